SELECT * EXCLUDE (ingestion_timestamp, recency)
FROM protected_customer_deliveries
WHERE ingestion_timestamp < TIMESTAMPTZ '2025-07-01 00:00:00+00'
QUALIFY recency = min(recency) OVER (PARTITION BY customer_id)
