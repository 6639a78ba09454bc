WITH per_run AS (
    SELECT *, row(city, state, zip_code) AS place
    FROM customer_deliveries
    QUALIFY recency = min(recency) OVER (PARTITION BY customer_id, ingestion_timestamp)
),
moves AS (
    SELECT *
    FROM per_run
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_id ORDER BY recency DESC)
)
SELECT
    customer_id,
    (row_number() OVER timeline)::INT AS version_no,
    city,
    state,
    zip_code,
    ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM moves
WINDOW timeline AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)
