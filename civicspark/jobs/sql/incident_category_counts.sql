-- Raw offense labels with their class and row counts.
WITH classes AS (
  SELECT code, min(value) AS value FROM rule_codes WHERE rule = 'offense_class' GROUP BY code
)
SELECT i.ucr_category, coalesce(c.value, 'other') AS crime_class, count(*)::BIGINT AS incident_rows
FROM incidents i LEFT JOIN classes c ON i.ucr_category = c.code
GROUP BY i.ucr_category, c.value
