-- How land records and non-null parcel shapes match on trimmed handle.
WITH rec AS (SELECT trim(handle) AS k FROM land_records),
shp AS (SELECT trim(handle) AS k FROM parcel_shapes WHERE shape IS NOT NULL),
shape_keys AS (SELECT k, count(*) AS n FROM shp GROUP BY k),
rec_keys AS (SELECT DISTINCT k FROM rec)
SELECT
  (SELECT count(*) FROM rec)::BIGINT AS records,
  (SELECT count(*) FROM rec WHERE k IN (SELECT k FROM shape_keys))::BIGINT AS matched_records,
  (SELECT count(*) FROM rec WHERE k NOT IN (SELECT k FROM shape_keys))::BIGINT AS unmatched_records,
  (SELECT count(DISTINCT k) FROM rec WHERE k NOT IN (SELECT k FROM shape_keys))::BIGINT AS unmatched_handles,
  (SELECT count(*) FROM shp)::BIGINT AS shapes,
  (SELECT count(*) FROM shp WHERE k NOT IN (SELECT k FROM rec_keys))::BIGINT AS orphan_shapes,
  (SELECT count(*) FROM shape_keys WHERE n >= 2)::BIGINT AS multi_shape_handles
