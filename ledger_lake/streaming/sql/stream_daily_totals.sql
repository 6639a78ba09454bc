SELECT
    transaction_date,
    count(*) AS transactions,
    sum(greatest(amount, 0)) AS money_in,
    sum(greatest(-amount, 0)) AS money_out
FROM int_transactions
GROUP BY transaction_date
