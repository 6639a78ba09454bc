WITH paired AS (
    SELECT
        date_trunc('month', earlier.transaction_date)::DATE AS month_then,
        date_trunc('month', later.transaction_date)::DATE AS month_now,
        earlier.amount AS was,
        later.amount AS is_now
    FROM int_transactions AS later
    LEFT JOIN transactions_before_last_quarter AS earlier USING (transaction_id)
),
by_month AS (
    SELECT *, unnest(list_distinct([month_then, month_now])) AS month_start
    FROM paired
)
SELECT
    month_start,
    coalesce(sum(was) FILTER (month_then = month_start), 0) AS total_then,
    coalesce(sum(is_now) FILTER (month_then IS NULL), 0) AS added,
    coalesce(sum(is_now) FILTER (month_then <> month_start), 0) AS moved_in,
    coalesce(sum(was) FILTER (month_now <> month_start), 0) AS moved_out,
    coalesce(sum(is_now - was) FILTER (month_then = month_now), 0) AS corrected,
    coalesce(sum(is_now) FILTER (month_now = month_start), 0) AS total_now
FROM by_month
GROUP BY month_start
