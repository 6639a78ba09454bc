SELECT *
FROM account_deliveries
WHERE account_type IN ('savings', 'checking', 'loan', 'investment')
