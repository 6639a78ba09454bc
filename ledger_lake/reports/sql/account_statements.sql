SELECT
    account_id,
    row_number() OVER statement AS line_no,
    transaction_id,
    transaction_date,
    amount,
    balance - coalesce(
        sum(amount) OVER (statement ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0
    ) AS balance_after
FROM int_transactions
JOIN int_accounts USING (account_id)
WINDOW statement AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
