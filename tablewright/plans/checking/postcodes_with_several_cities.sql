WITH per_city AS (
    SELECT country, address.postcode AS postcode, address.city AS city, count(*) AS n
    FROM buyers
    WHERE country IS NOT NULL AND address.postcode IS NOT NULL AND address.city IS NOT NULL
    GROUP BY ALL
)
SELECT country, postcode,
       sum(n)::BIGINT AS n_rows,
       count(*) AS n_cities,
       first(city ORDER BY n DESC, city) AS usual_city,
       (sum(n) - max(n))::BIGINT AS n_deviating
FROM per_city
GROUP BY country, postcode
HAVING count(*) > 1
