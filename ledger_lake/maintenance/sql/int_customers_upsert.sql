SELECT
    later.*,
    CASE
        WHEN earlier.customer_id IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM int_customers AS later
LEFT JOIN customers_before_last_quarter AS earlier ON earlier.customer_id = later.customer_id
