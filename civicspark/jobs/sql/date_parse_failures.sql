-- Raw incident date texts that do not parse, with their row counts.
WITH parsed AS (
  SELECT occurred_date, CASE
      WHEN regexp_full_match(occurred_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(occurred_date, '%Y-%m-%d')
      WHEN regexp_full_match(occurred_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_strptime(occurred_date, '%m/%d/%Y')
      WHEN regexp_full_match(occurred_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
        THEN try_strptime(occurred_date, '%m/%d/%Y %I:%M:%S %p')
    END AS d
  FROM incidents
)
SELECT occurred_date, count(*)::BIGINT AS failed_rows FROM parsed WHERE d IS NULL GROUP BY 1
