SELECT
    transaction_date,
    transaction_type,
    count(*) AS transactions,
    count(DISTINCT dim_account_id) AS accounts,
    sum(greatest(amount, 0)) AS money_in,
    sum(greatest(-amount, 0)) AS money_out
FROM joined_transactions
GROUP BY ALL
