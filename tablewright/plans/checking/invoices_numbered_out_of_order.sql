WITH numbered AS (
    SELECT invoice_id,
           regexp_extract(invoice_no, '(?s)\A(.*)-[0-9]+\z', 1) AS series,
           regexp_extract(invoice_no, '-([0-9]+)\z', 1)::BIGINT AS serial_no,
           issued_on
    FROM invoices
    WHERE issued_on IS NOT NULL AND regexp_matches(invoice_no, '-[0-9]{1,18}\z')
)
SELECT a.*,
       count(*) FILTER (b.serial_no < a.serial_no) AS n_lower,
       count(*) FILTER (b.serial_no > a.serial_no) AS n_higher
FROM numbered a JOIN numbered b ON a.series = b.series
WHERE sign(a.serial_no - b.serial_no) * sign(a.issued_on - b.issued_on) < 0
GROUP BY ALL
