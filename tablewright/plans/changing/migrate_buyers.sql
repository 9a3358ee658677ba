WITH numbered AS (
    SELECT buyer_id, generate_subscripts(phones, 1)::INT AS phone_no, unnest(phones) AS phone
    FROM buyers
)
SELECT buyer_id,
       buyer_name AS legal_name,
       coalesce(segment, 'unknown') AS segment,
       (balance * 100)::BIGINT AS balance_cents,
       address.street,
       address.city,
       address.postcode,
       phone_no,
       phone
FROM buyers LEFT JOIN (SELECT * FROM numbered WHERE phone IS NOT NULL) USING (buyer_id)
