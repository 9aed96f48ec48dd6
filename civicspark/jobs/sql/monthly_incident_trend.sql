-- City-wide valid incident totals per file month.
SELECT year, month, count(incident_id)::BIGINT AS total_incidents
FROM incidents
WHERE is_unfounded IS DISTINCT FROM '1' AND is_crime IS DISTINCT FROM '0'
GROUP BY year, month
