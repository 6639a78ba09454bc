SELECT *
FROM int_transactions
JOIN (
    SELECT transaction_id, count(*) AS deliveries FROM transaction_deliveries GROUP BY ALL
) USING (transaction_id)
