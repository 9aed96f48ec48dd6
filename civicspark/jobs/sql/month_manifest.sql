-- Expected file of every source and month from 2024-01 to 2025-06, and whether it landed.
WITH sources AS (
  SELECT DISTINCT split_part(path, '/', 2) AS source FROM incident_files
  WHERE len(string_split(path, '/')) >= 2
), months AS (
  SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS d
), grid AS (
  SELECT s.source, year(m.d)::INTEGER AS year, month(m.d)::INTEGER AS month,
         CASE WHEN m.d <= DATE '2024-03-01' THEN '2024/03'
              ELSE strftime(m.d + INTERVAL 1 MONTH, '%Y/%m') END AS folder,
         ['January','February','March','April','May','June','July','August','September',
          'October','November','December'][month(m.d)] || year(m.d)::VARCHAR || '.csv' AS file_name
  FROM sources s, months m
), landed AS (
  SELECT DISTINCT path FROM incident_files WHERE octet_length(content) > 0
)
SELECT g.source, g.year, g.month, g.folder, g.file_name, l.path IS NOT NULL AS landed
FROM grid g LEFT JOIN landed l ON l.path = 'raw/' || g.source || '/' || g.folder || '/' || g.file_name
