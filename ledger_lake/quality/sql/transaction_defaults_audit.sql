WITH last_real AS (
    SELECT
        transaction_id,
        arg_min(stated_date, recency) FILTER (stated_date IS NOT NULL) AS real_date,
        arg_min(raw_amount, recency) FILTER (raw_amount IS NOT NULL) AS real_amount
    FROM transaction_deliveries
    GROUP BY transaction_id
)
SELECT
    transaction_id,
    source_file,
    raw_date,
    stated_date IS NULL AS date_defaulted,
    raw_amount IS NULL AS amount_defaulted,
    if(date_defaulted, real_date, NULL) AS older_date,
    if(amount_defaulted, real_amount, NULL) AS older_amount
FROM surviving_transactions
JOIN last_real USING (transaction_id)
WHERE date_defaulted OR amount_defaulted
