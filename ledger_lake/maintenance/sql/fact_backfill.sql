WITH widened AS (
    SELECT account_id, dim_customer_id
    FROM account_deliveries
    LEFT JOIN dim_customers USING (customer_id)
    WHERE account_type IN ('savings', 'checking', 'loan', 'investment', 'credit')
    QUALIFY recency = min(recency) OVER (PARTITION BY account_id)
),
marked AS (
    SELECT *, transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AS in_range
    FROM joined_transactions
)
SELECT
    transaction_id,
    transaction_date,
    if(in_range, sha256(widened.account_id), marked.dim_account_id) AS dim_account_id,
    if(in_range, widened.dim_customer_id, marked.dim_customer_id) AS dim_customer_id,
    amount
FROM marked
LEFT JOIN widened ON widened.account_id = marked.account_id
