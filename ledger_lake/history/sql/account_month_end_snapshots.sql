WITH states AS (
    SELECT *
    FROM valid_account_deliveries
    JOIN months_of_year ON ingested_on <= last_day(month_start)
    QUALIFY recency = min(recency) OVER (PARTITION BY account_id, month_start)
)
SELECT
    account_id,
    month_start,
    customer_id,
    account_type,
    balance,
    ingestion_timestamp AS reported_at,
    balance - lag(balance) OVER (PARTITION BY account_id ORDER BY month_start) AS balance_change
FROM states
