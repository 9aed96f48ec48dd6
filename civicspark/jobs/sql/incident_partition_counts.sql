-- Rows, distinct ids and distinct sources per file month.
SELECT year, month, count(*)::BIGINT AS row_count,
       count(DISTINCT incident_id)::BIGINT AS distinct_ids,
       count(DISTINCT _source)::BIGINT AS sources
FROM incidents GROUP BY year, month
