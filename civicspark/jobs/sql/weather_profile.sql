-- Temperature and precipitation profile of the canonical weather rows.
WITH w AS (
  SELECT CASE WHEN regexp_full_match(trim(tmax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(tmax) AS DOUBLE) END AS tmax_c,
         CASE WHEN regexp_full_match(trim(tmin), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(tmin) AS DOUBLE) END AS tmin_c,
         CASE WHEN regexp_full_match(trim(prcp), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(prcp) AS DOUBLE) END AS prcp,
         CASE WHEN regexp_full_match(trim(snow), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(snow) AS DOUBLE) END AS snow
  FROM weather_obs
)
SELECT round(avg(tmax_c)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_tmax_c,
       round(avg(tmin_c)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_tmin_c,
       round(avg(tmax_c * 9.0 / 5.0 + 32.0)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_tmax_f,
       round(avg(tmin_c * 9.0 / 5.0 + 32.0)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_tmin_f,
       round(avg(prcp)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_prcp_mm,
       round(max(prcp)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_prcp_mm,
       round(max(snow)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_snow_mm,
       sum(snow) AS total_snow_mm
FROM w
