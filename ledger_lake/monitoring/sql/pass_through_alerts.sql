WITH inflow_days AS (
    SELECT DISTINCT account_id, stated_date AS first_date
    FROM surviving_transactions
    WHERE amount > 0
)
SELECT
    d.account_id,
    first_date,
    sum(greatest(amount, 0)) AS money_in,
    -sum(least(amount, 0)) AS money_out
FROM inflow_days AS d
JOIN surviving_transactions AS t
    ON t.account_id = d.account_id AND stated_date BETWEEN first_date AND first_date + 2
GROUP BY d.account_id, first_date
HAVING money_in >= 1000 AND abs(money_in - money_out) * 10 <= money_in
