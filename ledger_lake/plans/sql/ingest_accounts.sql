SELECT
    cells[1] AS account_id,
    cells[2] AS customer_id,
    cells[3] AS account_type,
    cells[4] AS opening_date,
    fifth_as_money AS balance,
    source_file
FROM landed_lines
WHERE feed = 'accounts'
