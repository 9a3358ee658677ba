WITH cells AS (
    SELECT 'invoices' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM invoices) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'invoice_lines', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice_lines) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
       count(value) AS n_distinct,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS max_repeat,
       (max(length(value)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM information_schema.columns LEFT JOIN counted USING (table_name, column_name)
WHERE table_name IN ('invoices', 'invoice_lines')
GROUP BY table_name, column_name
