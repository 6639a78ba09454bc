SELECT
    t.transaction_id,
    t.transaction_date,
    t.dim_account_id,
    t.dim_customer_id,
    CASE
        WHEN a.account_id IS NULL AND t.dim_customer_id IS NOT NULL THEN 'both'
        WHEN a.account_id IS NULL AND t.dim_account_id IS NOT NULL THEN 'account'
        WHEN t.dim_customer_id IS NOT NULL THEN 'customer'
    END AS repaired
FROM joined_transactions AS t
LEFT JOIN accounts_before_last_quarter AS a ON a.account_id = t.account_id
LEFT JOIN customers_before_last_quarter AS c ON c.customer_id = a.customer_id
WHERE c.customer_id IS NULL AND repaired IS NOT NULL
