SELECT account_id AS payer, partner AS payee, -amount AS sent, stated_date
FROM transfer_legs
WHERE is_out AND amount < 0 AND account_id <> partner
