-- The results of the 18 rules on "bars", a table whose columns and types are known to be right.
WITH judged AS (SELECT * FROM {{judge_bars}}), counts AS (
    SELECT ordinal,
        (SELECT count(*) FROM judged) AS element_count,
        (SELECT count(*) FROM judged WHERE list_contains(exempt, ordinal)) AS missing_count,
        (SELECT count(*) FROM judged WHERE list_contains(broken, ordinal)) AS unexpected_count
    FROM (SELECT unnest([2, 3, 4, 5, 6, 15, 16, 18]) AS ordinal)
)
SELECT ordinal::INT AS ordinal,
    CASE WHEN ordinal = 17 THEN EXISTS (SELECT 1 FROM bars)
         ELSE coalesce(unexpected_count, 0) = 0 END AS success,
    element_count, missing_count, unexpected_count
FROM range(1, 19) AS rules(ordinal)
LEFT JOIN counts USING (ordinal)
