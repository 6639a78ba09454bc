WITH requested AS (
    SELECT trim(customer_id, ' ') AS id, min(requested_at) AS first_requested_at
    FROM erasure_requests
    WHERE id <> ''
    GROUP BY id
)
SELECT
    id AS customer_id,
    first_requested_at,
    (SELECT count(*) FROM customer_deliveries d WHERE d.customer_id = id) AS staged_rows_deleted,
    (SELECT count(*) FROM dim_customers d WHERE d.customer_id = id) AS dimension_rows_deleted,
    (SELECT count(*) FROM fact_transactions WHERE dim_customer_id = sha256(id)) AS facts_unlinked
FROM requested
