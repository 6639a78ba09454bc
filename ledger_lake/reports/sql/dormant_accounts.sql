WITH idleness AS (
    SELECT
        a.* EXCLUDE (opening_date),
        last_activity,
        (DATE '2025-09-30' - coalesce(last_activity, opening_date))::INT AS idle_days
    FROM int_accounts AS a
    LEFT JOIN (
        SELECT account_id, max(transaction_date) AS last_activity
        FROM int_transactions
        WHERE transaction_date <= DATE '2025-09-30'
            AND coalesce(transaction_type, '') NOT IN ('fee', 'interest')
        GROUP BY account_id
    ) USING (account_id)
)
SELECT
    this.*,
    EXISTS (
        SELECT 1
        FROM idleness AS other
        WHERE other.customer_id = this.customer_id
            AND other.account_id <> this.account_id
            AND DATE '2025-09-30' - other.last_activity < 90
    ) AS owner_active
FROM idleness AS this
WHERE idle_days >= 90
