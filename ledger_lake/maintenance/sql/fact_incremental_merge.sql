SELECT
    later.*,
    CASE
        WHEN earlier.transaction_id IS NULL THEN 'inserted'
        WHEN earlier.transaction_date <> later.transaction_date THEN 'moved'
        WHEN earlier.amount <> later.amount
            OR sha256(earlier.transaction_type) IS DISTINCT FROM later.dim_transaction_type_id
            OR its_account.dim_account_id IS DISTINCT FROM later.dim_account_id THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM fact_transactions AS later
LEFT JOIN transactions_before_last_quarter AS earlier
    ON earlier.transaction_id = later.transaction_id
LEFT JOIN dim_accounts AS its_account ON its_account.account_id = earlier.account_id
