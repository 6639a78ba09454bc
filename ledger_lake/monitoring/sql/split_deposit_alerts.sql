WITH near_limit AS (
    SELECT customer_id, account_id, stated_date AS day, amount
    FROM surviving_transactions
    JOIN int_accounts USING (account_id)
    WHERE transaction_type = 'deposit' AND amount >= 8000 AND amount < 10000
)
SELECT
    ends.customer_id,
    window_end,
    min(day) AS first_date,
    count(*) AS deposits,
    count(DISTINCT account_id) AS accounts,
    sum(amount) AS total_amount
FROM (SELECT DISTINCT customer_id, day AS window_end FROM near_limit) AS ends
JOIN near_limit AS d
    ON d.customer_id = ends.customer_id AND day BETWEEN window_end - 6 AND window_end
GROUP BY ALL
HAVING count(*) >= 3
