WITH RECURSIVE exposures (account_id, day, is_origin) AS (
    SELECT account_id, stated_date, true
    FROM surviving_transactions
    JOIN fraud_verdicts USING (transaction_id)
    WHERE is_fraud AND account_id IS NOT NULL AND stated_date IS NOT NULL
    UNION
    SELECT payee, stated_date, false
    FROM exposures
    JOIN transfers_between_accounts ON payer = account_id AND stated_date >= day
)
SELECT account_id, min(day) AS exposed_on, bool_or(is_origin) AS has_fraud
FROM exposures
GROUP BY account_id
