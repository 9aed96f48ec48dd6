-- Neighborhood-months appearing more than once after spelling fixes.
WITH fixes AS (
  SELECT code, min(value) AS value FROM rule_codes WHERE rule = 'area_spelling' GROUP BY code
), monthly AS (
  SELECT neighborhood, year, month, count(incident_id) AS total_incidents
  FROM incidents
  WHERE is_unfounded IS DISTINCT FROM '1' AND is_crime IS DISTINCT FROM '0'
  GROUP BY neighborhood, year, month
), named AS (
  SELECT coalesce(f.value, m.neighborhood) AS neighborhood, m.year, m.month, m.total_incidents
  FROM monthly m LEFT JOIN fixes f ON m.neighborhood = f.code
)
SELECT neighborhood, year, month, count(*)::BIGINT AS row_count,
       sum(total_incidents)::BIGINT AS total_incidents
FROM named GROUP BY neighborhood, year, month HAVING count(*) >= 2
