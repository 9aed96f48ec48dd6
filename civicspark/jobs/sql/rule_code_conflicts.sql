-- Rule codes mapped to more than one value.
SELECT rule, code, list_sort(list(DISTINCT value)) AS "values"
FROM rule_codes GROUP BY rule, code HAVING count(DISTINCT value) >= 2
