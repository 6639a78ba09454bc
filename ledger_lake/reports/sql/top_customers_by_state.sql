WITH spending AS (
    SELECT state, make_date(year, month, 1) AS month_start, customer_id, sum(-amount) AS spent
    FROM joined_transactions
    WHERE amount < 0 AND state <> ''
    GROUP BY ALL
)
SELECT
    state,
    month_start,
    (row_number() OVER (league ORDER BY spent DESC, customer_id))::INT AS place,
    customer_id,
    spent,
    spent::DOUBLE / (sum(spent) OVER league)::DOUBLE AS share
FROM spending
WINDOW league AS (PARTITION BY state, month_start)
QUALIFY place <= 10
