-- reading customers_after_ingest for stg_customers
-- reading accounts_after_ingest for stg_accounts
-- reading transactions_after_ingest for stg_transactions
-- A transaction that no new file delivers keeps the customer that it had, if it had one.
WITH former_accounts AS (
    SELECT account_id, customer_id
    FROM valid_account_deliveries
    WHERE ingestion_timestamp < TIMESTAMPTZ '9999-01-01 00:00:00+00'
    QUALIFY recency = min(recency) OVER (PARTITION BY account_id)
),
former_links AS (
    SELECT t.transaction_id, sha256(a.customer_id) AS former_customer
    FROM surviving_transactions AS t
    JOIN former_accounts AS a USING (account_id)
    SEMI JOIN customer_deliveries AS c
        ON c.customer_id = a.customer_id
        AND c.ingestion_timestamp < TIMESTAMPTZ '9999-01-01 00:00:00+00'
    WHERE t.ingestion_timestamp < TIMESTAMPTZ '9999-01-01 00:00:00+00'
)
SELECT f.* REPLACE (coalesce(former_customer, dim_customer_id) AS dim_customer_id)
FROM fact_transactions AS f
LEFT JOIN former_links USING (transaction_id)
