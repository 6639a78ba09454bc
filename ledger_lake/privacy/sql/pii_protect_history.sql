SELECT s.* REPLACE (f.old_hash AS first_name, l.old_hash AS last_name, masked AS address)
FROM stg_customers AS s
LEFT JOIN name_hashes AS f ON f.name = trim(s.first_name, ' ')
LEFT JOIN name_hashes AS l ON l.name = trim(s.last_name, ' ')
LEFT JOIN address_masks ON clear = trim(s.address, ' ')
