SELECT transaction_id, account_id, transaction_type, amount, transaction_date
FROM surviving_transactions
