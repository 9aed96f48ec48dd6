-- Incident ids on two or more rows: rows, distinct rows, supplements and file months.
WITH dup AS (
  SELECT incident_id FROM incidents WHERE incident_id IS NOT NULL
  GROUP BY incident_id HAVING count(*) >= 2
), rows AS (
  SELECT i.* FROM incidents i JOIN dup USING (incident_id)
)
SELECT incident_id, count(*)::BIGINT AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM rows r2 WHERE r2.incident_id = r.incident_id))::BIGINT
         AS distinct_rows,
       count(*) FILTER (WHERE is_supplemented = 'Y')::BIGINT AS supplemented_rows,
       count(DISTINCT (year, month))::BIGINT AS file_months
FROM rows r GROUP BY incident_id
