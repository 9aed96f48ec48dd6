-- The 15 neighborhoods (spelling fixed after monthly grouping) with the most valid incidents.
WITH fixes AS (
  SELECT code, min(value) AS value FROM rule_codes WHERE rule = 'area_spelling' GROUP BY code
), monthly AS (
  SELECT neighborhood, year, month, count(incident_id) AS total_incidents
  FROM incidents
  WHERE is_unfounded IS DISTINCT FROM '1' AND is_crime IS DISTINCT FROM '0'
  GROUP BY neighborhood, year, month
), named AS (
  SELECT coalesce(f.value, m.neighborhood) AS neighborhood, m.total_incidents
  FROM monthly m LEFT JOIN fixes f ON m.neighborhood = f.code
)
SELECT neighborhood, sum(total_incidents)::BIGINT AS total FROM named
GROUP BY neighborhood ORDER BY total DESC, neighborhood ASC NULLS LAST LIMIT 15
