WITH gaps AS (
    SELECT
        *,
        day - lag(day) OVER (PARTITION BY account_id, description, amount ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT account_id, description, amount, stated_date AS day
        FROM surviving_transactions
    )
    WHERE amount < 0 AND COLUMNS(*) IS NOT NULL
)
SELECT
    account_id,
    description,
    amount,
    count(*) AS payment_days,
    count(*) FILTER (gap BETWEEN 26 AND 35) AS monthly_gaps,
    min(day) AS first_date,
    max(day) AS last_date
FROM gaps
GROUP BY ALL
HAVING payment_days >= 3 AND 4 * monthly_gaps >= 3 * count(gap)
