WITH members (table_name, key) AS (
    SELECT 'dim_customers', dim_customer_id FROM dim_customers
    UNION ALL SELECT 'dim_accounts', dim_account_id FROM dim_accounts
    UNION ALL SELECT 'dim_date', dim_date_id FROM dim_date
    UNION ALL SELECT 'dim_transaction_type', dim_transaction_type_id FROM dim_transaction_type
    UNION ALL SELECT 'fact_transactions', transaction_id FROM fact_transactions
),
links (table_name, key, amount) AS (
    SELECT 'dim_customers', dim_customer_id, amount FROM fact_transactions
    UNION ALL SELECT 'dim_accounts', dim_account_id, amount FROM fact_transactions
    UNION ALL SELECT 'dim_date', dim_date_id, amount FROM fact_transactions
    UNION ALL SELECT 'dim_transaction_type', dim_transaction_type_id, amount FROM fact_transactions
    UNION ALL SELECT 'fact_transactions', transaction_id, amount FROM fact_transactions
    WHERE COLUMNS('dim_.*') IS NOT NULL
),
all_tables (table_name) AS (
    SELECT unnest(
        ['dim_customers', 'dim_accounts', 'dim_date', 'dim_transaction_type', 'fact_transactions']
    )
)
SELECT
    table_name,
    count(DISTINCT members.key) AS row_count,
    if(table_name = 'fact_transactions', row_count, count(DISTINCT links.key)) AS used_rows,
    count(links.key) AS linked_facts,
    coalesce(sum(amount), 0) AS linked_amount
FROM all_tables
LEFT JOIN members USING (table_name)
LEFT JOIN links USING (table_name, key)
GROUP BY table_name
