SELECT
    later.*,
    CASE
        WHEN earlier.account_id IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    earlier.balance AS previous_balance
FROM int_accounts AS later
LEFT JOIN accounts_before_last_quarter AS earlier ON earlier.account_id = later.account_id
