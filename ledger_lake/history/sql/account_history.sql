WITH per_run AS (
    SELECT *, row(customer_id, account_type) AS holding
    FROM valid_account_deliveries
    QUALIFY recency = min(recency) OVER (PARTITION BY account_id, ingestion_timestamp)
),
changes AS (
    SELECT *
    FROM per_run
    WINDOW oldest_first AS (PARTITION BY account_id ORDER BY recency DESC)
    QUALIFY holding IS DISTINCT FROM lag(holding) OVER oldest_first
)
SELECT
    account_id,
    (row_number() OVER timeline)::INT AS version_no,
    customer_id,
    account_type,
    ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY account_id ORDER BY ingestion_timestamp)
