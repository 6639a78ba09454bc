SELECT *
FROM (
    SELECT
        old_hash,
        new_hash,
        (SELECT count(*) FROM int_customers WHERE first_name = old_hash) AS first_name_uses,
        (SELECT count(*) FROM int_customers WHERE last_name = old_hash) AS last_name_uses
    FROM name_hashes
)
WHERE first_name_uses + last_name_uses > 0
