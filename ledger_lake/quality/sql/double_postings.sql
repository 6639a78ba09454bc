SELECT
    min(transaction_id) AS first_transaction_id,
    account_id,
    transaction_date,
    transaction_type,
    amount,
    description,
    count(*) AS postings,
    amount * (count(*) - 1) AS excess_amount
FROM surviving_transactions
WHERE account_id IS NOT NULL AND amount <> 0 AND stated_date IS NOT NULL
GROUP BY account_id, transaction_date, transaction_type, amount, description
HAVING postings > 1
