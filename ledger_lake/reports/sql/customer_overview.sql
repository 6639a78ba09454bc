WITH holdings AS (
    SELECT customer_id, count(*) AS held, sum(balance) AS balance
    FROM dim_accounts
    GROUP BY customer_id
),
activity AS (
    SELECT
        customer_id,
        count(*) AS n,
        sum(greatest(amount, 0)) AS came_in,
        sum(greatest(-amount, 0)) AS went_out,
        max(transaction_date) AS last_transaction_date
    FROM joined_transactions
    GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, transaction_type AS top_type
    FROM joined_transactions
    WHERE transaction_type IS NOT NULL
    GROUP BY customer_id, transaction_type
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, top_type) = 1
)
SELECT
    customer_id,
    state,
    CASE
        WHEN date_of_birth <= DATE '2025-11-09'
        THEN (20251109 - strftime(date_of_birth, '%Y%m%d')::INT) // 10000
    END AS age,
    coalesce(held, 0) AS accounts,
    coalesce(balance, 0) AS current_balance,
    coalesce(n, 0) AS transactions,
    coalesce(came_in, 0) AS money_in,
    coalesce(went_out, 0) AS money_out,
    last_transaction_date,
    top_type
FROM dim_customers
LEFT JOIN holdings USING (customer_id)
LEFT JOIN activity USING (customer_id)
LEFT JOIN favourites USING (customer_id)
