WITH reported AS (
    SELECT *
    FROM valid_account_deliveries
    QUALIFY recency = min(recency) OVER (PARTITION BY account_id)
)
SELECT
    reported.account_id,
    balance AS reported_balance,
    ingested_on AS reported_on,
    count(transaction_id) AS transactions_since,
    balance + coalesce(sum(amount), 0) AS current_balance
FROM reported
LEFT JOIN int_transactions AS t
    ON t.account_id = reported.account_id
    AND transaction_date BETWEEN ingested_on AND DATE '2025-11-09'
GROUP BY reported.account_id, balance, ingested_on
