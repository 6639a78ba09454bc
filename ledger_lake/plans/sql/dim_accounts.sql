SELECT sha256(account_id) AS dim_account_id, *
FROM int_accounts
