-- The rows of the landing files, ordered by nothing but their file names and values.
SELECT *, NULL::TIMESTAMPTZ AS ingestion_timestamp
FROM ingest_transactions
