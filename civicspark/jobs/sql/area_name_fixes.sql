-- Raw neighborhood spellings, their canonical name and whether it is a residential area.
WITH fixes AS (
  SELECT code, min(value) AS value FROM rule_codes WHERE rule = 'area_spelling' GROUP BY code
), raw AS (
  SELECT neighborhood AS raw_name, count(*)::BIGINT AS incident_rows FROM incidents GROUP BY 1
), known AS (
  SELECT DISTINCT area_name FROM areas WHERE area_kind = 'residential'
)
SELECT r.raw_name, coalesce(f.value, r.raw_name) AS canonical,
       k.area_name IS NOT NULL AS known, r.incident_rows
FROM raw r LEFT JOIN fixes f ON r.raw_name = f.code
LEFT JOIN known k ON coalesce(f.value, r.raw_name) = k.area_name
