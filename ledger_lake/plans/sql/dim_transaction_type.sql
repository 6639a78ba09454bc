SELECT DISTINCT sha256(transaction_type) AS dim_transaction_type_id, transaction_type
FROM int_transactions
WHERE transaction_type IS NOT NULL
