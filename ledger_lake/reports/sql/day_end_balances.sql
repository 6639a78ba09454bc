-- Every account's balance at the end of every day of the year on which it was open.
WITH daily_net AS (
    SELECT account_id, transaction_date, sum(amount) AS net FROM int_transactions GROUP BY ALL
)
SELECT a.account_id, account_type, day, balance - coalesce(sum(net), 0) AS day_end
FROM int_accounts AS a
JOIN (SELECT DATE '2024-10-01' + range::INT AS day FROM range(365)) ON day >= opening_date
LEFT JOIN daily_net AS n ON n.account_id = a.account_id AND transaction_date > day
GROUP BY a.account_id, account_type, balance, day
