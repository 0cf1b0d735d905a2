SELECT suite_name, expectation_type, count(*) AS rule_count,
    len(list_distinct(flatten(list(coalesce(column_names, []))))) AS column_count
FROM quality_rules
GROUP BY ALL
