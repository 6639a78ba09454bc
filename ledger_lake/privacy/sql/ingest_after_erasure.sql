SELECT c.* EXCLUDE (ingestion_timestamp)
FROM customers_after_ingest AS c
ANTI JOIN erasure_requests AS r ON nullif(trim(r.customer_id, ' '), '') = trim(c.customer_id, ' ')
