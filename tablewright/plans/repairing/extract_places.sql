WITH flat AS (
    SELECT buyer_id, country, address.postcode AS postcode, address.city AS city,
           coalesce(country, address.postcode, address.city) IS NOT NULL AS has_place
    FROM buyers
)
SELECT buyer_id,
       if(has_place, dense_rank() OVER (
           PARTITION BY has_place ORDER BY country NULLS FIRST, postcode NULLS FIRST, city NULLS FIRST
       ), NULL) AS place_id,
       country, postcode, city
FROM flat
