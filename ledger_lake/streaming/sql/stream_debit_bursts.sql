SELECT
    account_id,
    stated_date AS transaction_date,
    transaction_id AS trigger_transaction_id,
    min(ingestion_timestamp) AS alerted_at
FROM transaction_deliveries
WHERE amount < 0 AND account_id IS NOT NULL AND stated_date IS NOT NULL
GROUP BY account_id, stated_date, transaction_id
QUALIFY row_number() OVER (
    PARTITION BY account_id, stated_date ORDER BY alerted_at, transaction_id
) = 4
