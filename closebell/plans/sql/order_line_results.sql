WITH lines AS (
    SELECT *, IF(isnan(l_quantity), NULL, l_quantity) AS quantity,
        IF(isnan(l_extendedprice), NULL, l_extendedprice) AS price,
        l_orderkey IS NULL AND l_linenumber IS NULL AS keyless,
        count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies
    FROM lineitem
), counts(ordinal, missing_count, unexpected_count) AS (
    SELECT 1, 0, count(*) - count(l_shipdate) FROM lines
    UNION ALL SELECT 2, 0, count(*) - count(quantity) FROM lines
    UNION ALL SELECT 5, count(*) FILTER (price IS NULL AND quantity IS NULL),
        count(*) FILTER (price <= quantity OR (price IS NULL) <> (quantity IS NULL)) FROM lines
    UNION ALL SELECT 6, count(*) FILTER (keyless), count(*) FILTER (copies > 1 AND NOT keyless)
        FROM lines
    UNION ALL SELECT 8, count(*) - count(l_returnflag),
        count(*) FILTER (l_returnflag NOT IN ('A', 'N', 'R')) FROM lines
)
SELECT ordinal, unexpected_count = 0 AS success, missing_count, unexpected_count FROM counts
UNION ALL SELECT 3, typeof(min(l_quantity)) = 'DOUBLE', NULL, NULL FROM lineitem
UNION ALL SELECT 4, typeof(min(l_linenumber)) = 'BIGINT', NULL, NULL FROM lineitem
UNION ALL SELECT 7, count(*) > 0, NULL, NULL FROM lineitem
