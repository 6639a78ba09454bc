WITH accumulated AS (
    SELECT
        transaction_id,
        account_id,
        amount,
        sum(abs(amount)) OVER (ORDER BY transaction_id) AS running_amount
    FROM int_transactions
)
SELECT
    *,
    (floor(running_amount)::BIGINT + 12500) // 25000
    - (floor(running_amount - abs(amount))::BIGINT + 12500) // 25000 AS hits
FROM accumulated
WHERE hits > 0
