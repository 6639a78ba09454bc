WITH sizes (detail, group_size) AS (
    SELECT 'date_zip5', count(*) FROM dim_customers GROUP BY date_of_birth, zip_code[:5]
    UNION ALL
    SELECT 'year_zip3', count(*) FROM dim_customers GROUP BY year(date_of_birth), zip_code[:3]
    UNION ALL
    SELECT 'decade_state', count(*) FROM dim_customers GROUP BY year(date_of_birth) // 10, state
)
SELECT
    detail,
    group_size,
    count(*) AS group_count,
    group_size * count(*) AS customers,
    sum(customers) OVER (PARTITION BY detail ORDER BY group_size)
    / sum(customers) OVER (PARTITION BY detail) AS share_at_most
FROM sizes
GROUP BY detail, group_size
