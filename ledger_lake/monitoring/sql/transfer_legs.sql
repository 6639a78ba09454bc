SELECT
    *,
    split_part(description, ' ', 2) = 'to' AS is_out,
    split_part(description, ' ', 3) AS partner,
    split_part(description, ' ', 5) AS transfer_ref
FROM surviving_transactions
WHERE regexp_full_match(description, 'Transfer (to|from) [0-9]+ ref [0-9]+')
