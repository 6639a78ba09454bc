SELECT
    transaction_id,
    account_id,
    customer_id,
    amount,
    CASE
        WHEN account_id IS NULL THEN 'no_account_id'
        WHEN dim_account_id IS NOT NULL THEN 'unknown_customer'
        WHEN account_id IN (SELECT trim(account_id, ' ') FROM stg_accounts) THEN 'rejected_account'
        ELSE 'unknown_account'
    END AS reason
FROM joined_transactions
WHERE dim_customer_id IS NULL
