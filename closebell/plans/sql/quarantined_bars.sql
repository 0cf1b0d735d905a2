SELECT * EXCLUDE (broken, exempt), coalesce(array_to_string(broken, ','), '') AS broken_rules,
    len(broken) > 0 AS quarantined
FROM {{judged_bars}}
