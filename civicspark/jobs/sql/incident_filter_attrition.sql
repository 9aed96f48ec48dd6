-- Rows kept and removed by the unfounded / not-a-crime flag filter.
WITH c AS (
  SELECT count(*) AS rows_in,
         count(*) FILTER (WHERE is_unfounded IS NOT DISTINCT FROM '1') AS removed_unfounded,
         count(*) FILTER (WHERE is_unfounded IS DISTINCT FROM '1'
                          AND is_crime IS NOT DISTINCT FROM '0') AS removed_not_crime
  FROM incidents
)
SELECT rows_in::BIGINT AS rows_in, removed_unfounded::BIGINT AS removed_unfounded,
       removed_not_crime::BIGINT AS removed_not_crime,
       (rows_in - removed_unfounded - removed_not_crime)::BIGINT AS rows_kept,
       round((removed_unfounded + removed_not_crime) * 100::DECIMAL(38, 18) / rows_in, 2)::DOUBLE
         AS removed_pct
FROM c
