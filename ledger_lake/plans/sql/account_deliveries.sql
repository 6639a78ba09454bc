-- Every staged account row with all five values, cleansed. A newer row has a lower recency.
WITH cleansed AS (
    SELECT
        nullif(trim(s.account_id, ' '), '') AS account_id,
        nullif(trim(s.customer_id, ' '), '') AS customer_id,
        lower(trim(s.account_type, ' ')) AS account_type,
        TRY_CAST(regexp_extract(s.opening_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS opening_date,
        s.balance,
        s.ingestion_timestamp,
        make_timestamp(epoch_us(s.ingestion_timestamp))::DATE AS ingested_on,
        row_number() OVER (
            PARTITION BY trim(s.account_id, ' ')
            ORDER BY
                s.ingestion_timestamp DESC, s.source_file DESC, s.account_id DESC,
                s.customer_id DESC, s.account_type DESC, s.opening_date DESC, s.balance DESC
        ) AS recency
    FROM stg_accounts AS s
)
SELECT *
FROM cleansed
WHERE COLUMNS(*) IS NOT NULL
