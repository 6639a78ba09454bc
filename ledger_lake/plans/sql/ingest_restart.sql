SELECT
    source_file,
    count(*) AS row_count,
    count(*) - count(amount) AS null_amounts,
    coalesce(sum(amount), 0) AS amount_total
FROM ingest_transactions
GROUP BY source_file
