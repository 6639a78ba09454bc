-- The surviving rows as they were when the last quarter began.
SELECT *
FROM transaction_deliveries
WHERE ingestion_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
QUALIFY recency = min(recency) OVER (PARTITION BY transaction_id)
