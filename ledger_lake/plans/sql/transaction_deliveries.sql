-- Every staged transaction row with an id, cleansed. The newest has recency 1.
SELECT
    trim(s.transaction_id, ' ') AS transaction_id,
    nullif(trim(s.account_id, ' '), '') AS account_id,
    lower(s.transaction_type) AS transaction_type,
    s.amount AS raw_amount,
    coalesce(s.amount, 0) AS amount,
    s.transaction_date AS raw_date,
    TRY_CAST(regexp_extract(s.transaction_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS stated_date,
    coalesce(stated_date, DATE '2025-11-09') AS transaction_date,
    s.description,
    s.ingestion_timestamp,
    s.source_file,
    row_number() OVER (
        PARTITION BY trim(s.transaction_id, ' ')
        ORDER BY
            s.ingestion_timestamp DESC, s.source_file DESC, s.transaction_id DESC,
            s.account_id DESC, s.transaction_date DESC, s.transaction_type DESC, s.amount DESC,
            s.description DESC
    ) AS recency
FROM stg_transactions AS s
WHERE trim(s.transaction_id, ' ') <> ''
