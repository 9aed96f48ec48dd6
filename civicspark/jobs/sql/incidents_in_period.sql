-- Incident rows of file months 2024-10 to 2025-03.
SELECT * FROM incidents WHERE year * 100 + month BETWEEN 202410 AND 202503
