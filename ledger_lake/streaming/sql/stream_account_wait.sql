WITH pairs AS (
    SELECT transaction_id, account_id, min(ingestion_timestamp) AS first_seen
    FROM transaction_deliveries
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
arrivals AS (
    SELECT account_id, min(ingestion_timestamp) AS arrived
    FROM valid_account_deliveries
    GROUP BY ALL
)
SELECT
    pairs.*,
    if(epoch_us(arrived) - epoch_us(first_seen) <= 168 * 3600e6, 'released', 'expired') AS outcome,
    if(outcome = 'released', arrived, NULL) AS released_at
FROM pairs
LEFT JOIN arrivals USING (account_id)
WHERE arrived IS NULL OR arrived > first_seen
