-- Raw vacancy flags with their normalized value.
SELECT vacantland, CASE WHEN upper(vacantland) = 'Y' THEN 1 ELSE 0 END AS vacant_flag,
       count(*)::BIGINT AS record_count
FROM land_records GROUP BY vacantland
