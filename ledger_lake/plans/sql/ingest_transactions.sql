SELECT * EXCLUDE (channel)
FROM ingest_schema_growth
