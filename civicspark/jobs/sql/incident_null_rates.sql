-- Null count and percentage of every incident column (NaN coordinates count as null).
SELECT 'incident_id' AS column_name, count(*) FILTER (WHERE incident_id IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE incident_id IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'occurred_date' AS column_name, count(*) FILTER (WHERE occurred_date IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE occurred_date IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'occurred_time' AS column_name, count(*) FILTER (WHERE occurred_time IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE occurred_time IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE address IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'address_secondary' AS column_name, count(*) FILTER (WHERE address_secondary IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE address_secondary IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'district' AS column_name, count(*) FILTER (WHERE district IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE district IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'neighborhood' AS column_name, count(*) FILTER (WHERE neighborhood IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE neighborhood IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'ward' AS column_name, count(*) FILTER (WHERE ward IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE ward IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude))::BIGINT AS null_count,
       round(count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude))::BIGINT AS null_count,
       round(count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'crime_code' AS column_name, count(*) FILTER (WHERE crime_code IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE crime_code IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'crime_description' AS column_name, count(*) FILTER (WHERE crime_description IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE crime_description IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'ucr_category' AS column_name, count(*) FILTER (WHERE ucr_category IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE ucr_category IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'is_crime' AS column_name, count(*) FILTER (WHERE is_crime IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE is_crime IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'is_unfounded' AS column_name, count(*) FILTER (WHERE is_unfounded IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE is_unfounded IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'firearm_used' AS column_name, count(*) FILTER (WHERE firearm_used IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE firearm_used IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'felony_misd' AS column_name, count(*) FILTER (WHERE felony_misd IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE felony_misd IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'is_supplemented' AS column_name, count(*) FILTER (WHERE is_supplemented IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE is_supplemented IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT '_source' AS column_name, count(*) FILTER (WHERE _source IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE _source IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT '_ingested_at' AS column_name, count(*) FILTER (WHERE _ingested_at IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE _ingested_at IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE year IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
UNION ALL
SELECT 'month' AS column_name, count(*) FILTER (WHERE month IS NULL)::BIGINT AS null_count,
       round(count(*) FILTER (WHERE month IS NULL) * 100::DECIMAL(38, 18) / count(*), 2)::DOUBLE AS null_pct
FROM incidents
