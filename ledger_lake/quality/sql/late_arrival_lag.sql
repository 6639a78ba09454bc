WITH arrivals AS (
    SELECT transaction_id, make_timestamp(epoch_us(min(ingestion_timestamp)))::DATE AS arrived
    FROM transaction_deliveries
    GROUP BY transaction_id
)
SELECT
    (arrived - stated_date)::INT AS lag_days,
    count(*) AS transactions,
    sum(abs(amount)) AS gross_amount,
    sum(transactions) OVER (ORDER BY lag_days) / sum(transactions) OVER () AS share_arrived
FROM surviving_transactions
JOIN arrivals USING (transaction_id)
WHERE stated_date IS NOT NULL
GROUP BY lag_days
