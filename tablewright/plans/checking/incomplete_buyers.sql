SELECT buyer_id, buyer_name, segment, address.city AS city
FROM buyers
WHERE buyer_name IS NULL OR segment IS NULL OR address.city IS NULL
