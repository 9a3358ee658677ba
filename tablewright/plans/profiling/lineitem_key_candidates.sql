WITH subsets AS (
    SELECT mask,
           concat_ws(',', if(mask & 16 > 0, 'l_linenumber', NULL), if(mask & 8 > 0, 'l_orderkey', NULL),
                     if(mask & 4 > 0, 'l_partkey', NULL), if(mask & 2 > 0, 'l_shipdate', NULL),
                     if(mask & 1 > 0, 'l_suppkey', NULL)) AS column_set
    FROM range(1, 32) AS masks(mask)
),
combinations AS (
    SELECT 31 - grouping(l_linenumber, l_orderkey, l_partkey, l_shipdate, l_suppkey) AS mask,
           (l_linenumber IS NOT NULL)::INT + (l_orderkey IS NOT NULL)::INT + (l_partkey IS NOT NULL)::INT
               + (l_shipdate IS NOT NULL)::INT + (l_suppkey IS NOT NULL)::INT AS n_filled,
           count(*) AS n
    FROM lineitem
    GROUP BY CUBE (l_linenumber, l_orderkey, l_partkey, l_shipdate, l_suppkey)
),
verdicts AS (
    SELECT mask, column_set,
           coalesce(sum(n) FILTER (n_filled < bit_count(mask)), 0)::BIGINT AS n_null_rows,
           count(*) FILTER (n_filled = bit_count(mask) AND n > 1) AS n_repeated,
           n_null_rows = 0 AND n_repeated = 0 AS is_key
    FROM subsets LEFT JOIN combinations USING (mask)
    GROUP BY mask, column_set
)
SELECT column_set, n_null_rows, n_repeated, is_key,
       is_key AND NOT EXISTS (
           SELECT 1 FROM verdicts AS part
           WHERE part.is_key AND part.mask <> whole.mask AND part.mask & whole.mask = part.mask
       ) AS is_minimal
FROM verdicts AS whole
