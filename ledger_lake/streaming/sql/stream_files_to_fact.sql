-- reading untimed_landing_transactions for stg_transactions
SELECT *
FROM fact_transactions
