SELECT
    sha256(transaction_id) AS fact_transaction_id,
    transaction_id,
    dim_transaction_type_id,
    dim_account_id,
    dim_customer_id,
    dim_date_id,
    amount,
    transaction_date
FROM joined_transactions
