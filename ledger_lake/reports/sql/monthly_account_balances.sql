SELECT
    account_id,
    date_trunc('month', day)::DATE AS month_start,
    count(*)::INT AS days_open,
    last(day_end ORDER BY day) AS closing_balance,
    min(day_end) AS lowest_balance,
    avg(day_end)::DOUBLE AS average_balance,
    (count(*) FILTER (day_end < 0))::INT AS days_negative
FROM day_end_balances
GROUP BY ALL
