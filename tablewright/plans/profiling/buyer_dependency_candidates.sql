WITH names AS (
    SELECT unnest(['tax_no', 'segment', 'country', 'address.postcode', 'address.city']) AS name
),
cells AS (
    UNPIVOT (
        SELECT buyer_id, tax_no, segment, country,
               address.postcode AS "address.postcode", address.city AS "address.city"
        FROM buyers
    ) ON COLUMNS(* EXCLUDE buyer_id)
),
combinations AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value, count(*) AS n
    FROM cells AS a JOIN cells AS b USING (buyer_id)
    GROUP BY a.name, b.name, a.value, b.value
),
per_value AS (
    SELECT determinant, dependent, sum(n) AS n_all, max(n) AS n_usual, count(*) AS n_partners
    FROM combinations
    GROUP BY determinant, dependent, value
),
pairs AS (
    SELECT a.name AS determinant, b.name AS dependent
    FROM names AS a JOIN names AS b ON a.name <> b.name
)
SELECT determinant, dependent,
       coalesce(sum(n_all), 0)::BIGINT AS n_rows,
       count(n_all) AS n_values,
       count(*) FILTER (n_partners > 1) AS n_ambiguous,
       coalesce(sum(n_all - n_usual), 0)::BIGINT AS n_deviating
FROM pairs LEFT JOIN per_value USING (determinant, dependent)
GROUP BY determinant, dependent
