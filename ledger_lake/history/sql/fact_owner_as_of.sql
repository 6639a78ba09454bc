WITH day_ends AS (
    SELECT *
    FROM valid_account_deliveries
    QUALIFY recency = min(recency) OVER (PARTITION BY account_id, ingested_on)
)
SELECT
    t.transaction_id,
    t.account_id,
    t.transaction_date,
    past.customer_id AS customer_id_then,
    past.account_type AS account_type_then,
    today.customer_id AS customer_id_now
FROM int_transactions AS t
ASOF LEFT JOIN day_ends AS past
    ON past.account_id = t.account_id AND past.ingested_on <= t.transaction_date
LEFT JOIN int_accounts AS today ON today.account_id = t.account_id
