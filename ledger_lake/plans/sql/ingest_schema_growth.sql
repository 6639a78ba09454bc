SELECT
    cells[1] AS transaction_id,
    cells[2] AS account_id,
    cells[3] AS transaction_date,
    cells[4] AS transaction_type,
    fifth_as_money AS amount,
    cells[6] AS description,
    if(arrived_at >= TIMESTAMPTZ '2025-10-26 00:00:00+00', cells[7], NULL) AS channel,
    source_file
FROM landed_lines
WHERE feed = 'transactions'
