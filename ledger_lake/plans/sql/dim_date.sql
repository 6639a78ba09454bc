SELECT DISTINCT
    strftime(transaction_date, '%Y%m%d') AS dim_date_id,
    transaction_date AS date,
    year(transaction_date)::INT AS year,
    month(transaction_date)::INT AS month,
    day(transaction_date)::INT AS day
FROM int_transactions
