-- reading customers_after_ingest for stg_customers
-- reading accounts_after_ingest for stg_accounts
-- reading transactions_after_ingest for stg_transactions
SELECT 'stg_customers' AS table_name, count(*) AS row_count, NULL AS money_total FROM stg_customers
UNION ALL SELECT 'stg_accounts', count(*), coalesce(sum(balance), 0) FROM stg_accounts
UNION ALL SELECT 'stg_transactions', count(*), coalesce(sum(amount), 0) FROM stg_transactions
UNION ALL SELECT 'int_customers', count(*), NULL FROM int_customers
UNION ALL SELECT 'int_accounts', count(*), coalesce(sum(balance), 0) FROM int_accounts
UNION ALL SELECT 'int_transactions', count(*), coalesce(sum(amount), 0) FROM int_transactions
UNION ALL SELECT 'dim_customers', count(*), NULL FROM dim_customers
UNION ALL SELECT 'dim_accounts', count(*), coalesce(sum(balance), 0) FROM dim_accounts
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_transaction_type', count(*), NULL FROM dim_transaction_type
UNION ALL SELECT 'fact_transactions', count(*), coalesce(sum(amount), 0) FROM fact_transactions
