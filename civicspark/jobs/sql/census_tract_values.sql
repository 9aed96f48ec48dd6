-- Tract values of the study counties from the newest full-form census payload.
WITH p AS (
  SELECT payload_id, vintage, fetched_at, from_json(body, '[["VARCHAR"]]') AS rows
  FROM census_payloads
), newest AS (
  SELECT * FROM p WHERE list_contains(rows[1], 'B25070_007E')
  ORDER BY vintage DESC, fetched_at DESC LIMIT 1
), r AS (
  SELECT rows[1] AS header, unnest(rows[2:]) AS row FROM newest
), f AS (
  SELECT row[list_position(header, 'state')] AS state,
         row[list_position(header, 'county')] AS county,
         row[list_position(header, 'tract')] AS tract,
         row[list_position(header, 'B19013_001E')] AS income,
         row[list_position(header, 'B25070_001E')] AS total,
         row[list_position(header, 'B25070_007E')] AS b7,
         row[list_position(header, 'B25070_008E')] AS b8,
         row[list_position(header, 'B25070_009E')] AS b9,
         row[list_position(header, 'B25070_010E')] AS b10
  FROM r WHERE row IS DISTINCT FROM header
), n AS (
  SELECT state, county, tract,
         CASE WHEN regexp_full_match(trim(income), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(income) AS DOUBLE) END AS income,
         CASE WHEN regexp_full_match(trim(total), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(total) AS DOUBLE) END AS total,
         CASE WHEN regexp_full_match(trim(b7), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(b7) AS DOUBLE) END AS b7,
         CASE WHEN regexp_full_match(trim(b8), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(b8) AS DOUBLE) END AS b8,
         CASE WHEN regexp_full_match(trim(b9), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(b9) AS DOUBLE) END AS b9,
         CASE WHEN regexp_full_match(trim(b10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(b10) AS DOUBLE) END AS b10
  FROM f WHERE county IN ('510', '189')
)
SELECT state || county || tract AS geoid, county AS countyfp, income AS median_income,
       CASE WHEN total = 0 THEN NULL ELSE (b7 + b8 + b9 + b10) / total END AS rent_burden
FROM n
