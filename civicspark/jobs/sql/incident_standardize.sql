-- Parsed ISO date, day of week (1 = Sunday) and offense class of every incident row.
WITH classes AS (
  SELECT code, min(value) AS value FROM rule_codes WHERE rule = 'offense_class' GROUP BY code
), parsed AS (
  SELECT i.*, CASE
      WHEN regexp_full_match(occurred_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(occurred_date, '%Y-%m-%d')::DATE
      WHEN regexp_full_match(occurred_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_strptime(occurred_date, '%m/%d/%Y')::DATE
      WHEN regexp_full_match(occurred_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
        THEN try_strptime(occurred_date, '%m/%d/%Y %I:%M:%S %p')::DATE
    END AS d
  FROM incidents i
)
SELECT p.incident_id, p.occurred_date, strftime(p.d, '%Y-%m-%d') AS occurred_date_iso,
       (dayofweek(p.d) + 1)::INTEGER AS day_of_week, p.ucr_category,
       coalesce(c.value, 'other') AS crime_class, p.neighborhood, p.year, p.month
FROM parsed p LEFT JOIN classes c ON p.ucr_category = c.code
