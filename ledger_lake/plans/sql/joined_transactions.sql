-- Every transaction with the columns of all the dimension rows that it finds.
SELECT *
FROM int_transactions
LEFT JOIN dim_accounts USING (account_id)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_transaction_type USING (transaction_type)
LEFT JOIN dim_date ON date = transaction_date
