WITH counted AS (
    UNPIVOT (
        SELECT 'stg_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM stg_customers
        UNION ALL BY NAME
        SELECT 'stg_accounts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM stg_accounts
        UNION ALL BY NAME
        SELECT 'stg_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
        FROM stg_transactions
    )
    ON * EXCLUDE (table_name, row_count) INTO NAME column_name VALUE filled
)
SELECT
    table_name,
    column_name,
    ordinal_position AS ordinal,
    CASE
        WHEN data_type = 'VARCHAR' THEN 'string'
        WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
        ELSE lower(data_type)
    END AS data_type,
    row_count,
    row_count - filled AS null_count
FROM counted
JOIN information_schema.columns USING (table_name, column_name)
