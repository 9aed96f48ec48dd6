-- Raw land-record area codes, their integral code and area name.
WITH raw AS (
  SELECT nbrhd, count(*)::BIGINT AS record_count FROM land_records GROUP BY nbrhd
), coded AS (
  SELECT nbrhd, record_count,
         CASE WHEN regexp_full_match(trim(nbrhd), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND TRY_CAST(trim(nbrhd) AS DOUBLE) = floor(TRY_CAST(trim(nbrhd) AS DOUBLE))
                   AND abs(TRY_CAST(trim(nbrhd) AS DOUBLE)) < 2147483647
              THEN TRY_CAST(trim(nbrhd) AS DOUBLE)::INTEGER END AS code
  FROM raw
)
SELECT c.nbrhd, c.code, coalesce(a.area_name, 'Unknown') AS neighborhood_name, c.record_count
FROM coded c LEFT JOIN areas a ON a.area_id = c.code AND a.area_kind = 'residential'
