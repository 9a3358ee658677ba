WITH documents AS (
    SELECT message_id, received_at, if(json_valid(body), body, 'null')::JSON AS document
    FROM invoice_messages
),
lines AS (
    SELECT message_id, unnest(json_extract(document, '$.lines[*]')) AS line
    FROM documents
    WHERE json_type(document, '$.invoice_no') = 'VARCHAR' AND json_type(document, '$.lines') = 'ARRAY'
),
well_formed AS (
    SELECT message_id,
           count(*) AS n_lines,
           sum(try_cast(line ->> 'quantity' AS INTEGER))::BIGINT AS units,
           bool_and(EXISTS (SELECT 1 FROM products WHERE sku = (line ->> 'sku'))) AS all_known
    FROM lines
    GROUP BY message_id
    HAVING bool_and(coalesce(
        json_type(line, '$.sku') = 'VARCHAR'
        AND json_type(line, '$.quantity') IN ('BIGINT', 'UBIGINT')
        AND try_cast(line ->> 'quantity' AS INTEGER) BETWEEN 1 AND 1000000, false))
)
SELECT message_id,
       CASE WHEN row_number() OVER (
                     PARTITION BY (document ->> 'invoice_no') ORDER BY received_at, message_id
                 ) > 1 THEN 'repeated'
            WHEN NOT all_known THEN 'unknown_sku'
            ELSE 'accepted' END AS outcome,
       document ->> 'invoice_no' AS invoice_no, n_lines, units
FROM documents JOIN well_formed USING (message_id)
UNION ALL
SELECT message_id, 'malformed', NULL, NULL, NULL FROM documents ANTI JOIN well_formed USING (message_id)
