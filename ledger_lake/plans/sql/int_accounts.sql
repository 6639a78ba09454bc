SELECT account_id, customer_id, account_type, opening_date, balance
FROM valid_account_deliveries
QUALIFY recency = min(recency) OVER (PARTITION BY account_id)
