SELECT account_id, customer_id, account_type, opening_date, balance
FROM valid_account_deliveries
WHERE ingestion_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
QUALIFY recency = min(recency) OVER (PARTITION BY account_id)
