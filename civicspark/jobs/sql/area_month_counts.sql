-- Valid incidents per (neighborhood, file year, file month) split by offense class.
WITH classes AS (
  SELECT code, min(value) AS value FROM rule_codes WHERE rule = 'offense_class' GROUP BY code
), valid AS (
  SELECT i.incident_id, i.neighborhood, i.year, i.month, coalesce(c.value, 'other') AS crime_class
  FROM incidents i LEFT JOIN classes c ON i.ucr_category = c.code
  WHERE i.is_unfounded IS DISTINCT FROM '1' AND i.is_crime IS DISTINCT FROM '0'
)
SELECT neighborhood, year, month,
       count(incident_id)::BIGINT AS total_incidents,
       count(*) FILTER (WHERE crime_class = 'violent')::BIGINT AS violent_count,
       count(*) FILTER (WHERE crime_class = 'property')::BIGINT AS property_count,
       count(*) FILTER (WHERE crime_class = 'drug')::BIGINT AS drug_count,
       count(*) FILTER (WHERE crime_class = 'other')::BIGINT AS other_count,
       round((count(*) FILTER (WHERE crime_class = 'violent'))::DECIMAL(38, 18)
             / nullif(count(incident_id), 0), 4)::DOUBLE AS violent_crime_pct
FROM valid GROUP BY neighborhood, year, month
