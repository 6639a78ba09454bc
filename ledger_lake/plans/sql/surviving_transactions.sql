SELECT *
FROM transaction_deliveries
WHERE recency = 1
