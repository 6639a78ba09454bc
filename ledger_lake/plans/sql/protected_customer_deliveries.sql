SELECT d.* REPLACE (f.old_hash AS first_name, l.old_hash AS last_name, masked AS address)
FROM customer_deliveries AS d
LEFT JOIN name_hashes AS f ON f.name = d.first_name
LEFT JOIN name_hashes AS l ON l.name = d.last_name
LEFT JOIN address_masks ON clear = d.address
