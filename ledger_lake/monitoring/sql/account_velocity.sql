WITH daily AS (
    SELECT account_id, stated_date AS day, count(*) AS n, sum(greatest(-amount, 0)) AS outflow
    FROM surviving_transactions
    GROUP BY ALL
)
SELECT
    today.account_id,
    today.day AS transaction_date,
    (sum(past.n) FILTER (past.day = today.day))::BIGINT AS count_1d,
    (sum(past.n) FILTER (past.day > today.day - 7))::BIGINT AS count_7d,
    sum(past.n)::BIGINT AS count_30d,
    sum(past.outflow) FILTER (past.day = today.day) AS out_1d,
    sum(past.outflow) FILTER (past.day > today.day - 7) AS out_7d,
    sum(past.outflow) AS out_30d
FROM daily AS today
JOIN daily AS past
    ON past.account_id = today.account_id AND past.day BETWEEN today.day - 29 AND today.day
GROUP BY ALL
