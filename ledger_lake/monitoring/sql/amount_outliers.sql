WITH eligible AS (
    SELECT transaction_id, account_id, transaction_type, amount
    FROM int_transactions
    WHERE amount <> 0
),
centres AS (
    SELECT
        account_id,
        transaction_type,
        list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM eligible
    GROUP BY ALL
    HAVING count(*) >= 10
),
spreads AS (
    SELECT
        centres.*,
        list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2] AS median_deviation
    FROM centres
    JOIN eligible USING (account_id, transaction_type)
    GROUP BY ALL
)
SELECT *
FROM eligible
JOIN spreads USING (account_id, transaction_type)
WHERE median_deviation > 0 AND abs(amount - median_amount) > 10 * median_deviation
