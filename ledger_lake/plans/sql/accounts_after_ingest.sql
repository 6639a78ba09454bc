-- The staged history and the landing files, which are loaded later than all of it.
SELECT * FROM stg_accounts
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '9999-01-01 00:00:00+00' AS ingestion_timestamp FROM ingest_accounts
