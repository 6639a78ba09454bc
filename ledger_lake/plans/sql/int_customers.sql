SELECT * EXCLUDE (ingestion_timestamp, recency)
FROM protected_customer_deliveries
WHERE recency = 1
