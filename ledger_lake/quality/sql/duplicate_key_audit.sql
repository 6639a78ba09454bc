WITH staged (table_name, id, ingestion_timestamp, source_file, payload) AS (
    SELECT
        'stg_customers', customer_id, ingestion_timestamp, source_file,
        [first_name, last_name, date_of_birth::TEXT, address, city, state, zip]
    FROM stg_customers
    UNION ALL
    SELECT
        'stg_accounts', account_id, ingestion_timestamp, source_file,
        [customer_id, account_type, opening_date, balance::TEXT]
    FROM stg_accounts
    UNION ALL
    SELECT
        'stg_transactions', transaction_id, ingestion_timestamp, source_file,
        [account_id, transaction_date, transaction_type, amount::TEXT, description]
    FROM stg_transactions
),
ranked AS (
    SELECT
        *,
        trim(id, ' ') AS record_id,
        rank() OVER (
            PARTITION BY table_name, record_id ORDER BY ingestion_timestamp DESC, source_file DESC
        ) AS recency
    FROM staged
    WHERE record_id <> ''
)
SELECT
    table_name,
    record_id,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    count(DISTINCT payload) AS variants,
    count(DISTINCT payload) FILTER (recency = 1) > 1 AS newest_is_tied
FROM ranked
GROUP BY table_name, record_id
HAVING row_count > 1
