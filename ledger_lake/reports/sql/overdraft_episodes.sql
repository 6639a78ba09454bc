WITH marked AS (
    SELECT *, count_if(day_end >= 0) OVER (PARTITION BY account_id ORDER BY day) AS days_in_credit
    FROM day_end_balances
    WHERE account_type IN ('checking', 'savings')
)
SELECT
    account_id,
    min(day) AS first_date,
    max(day) AS last_date,
    count(*)::INT AS days,
    min(day_end) AS lowest_balance,
    max(day) = DATE '2025-09-30' AS is_open
FROM marked
WHERE day_end < 0
GROUP BY account_id, days_in_credit
