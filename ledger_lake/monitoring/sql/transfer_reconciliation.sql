SELECT
    transfer_ref,
    count(*) FILTER (is_out) AS out_legs,
    count(*) FILTER (NOT is_out) AS in_legs,
    sum(amount) AS net_amount,
    CASE
        WHEN out_legs > 1 OR in_legs > 1 THEN 'doubled'
        WHEN out_legs = 0 THEN 'no_out'
        WHEN in_legs = 0 THEN 'no_in'
        WHEN count(DISTINCT if(is_out, [account_id, partner], [partner, account_id])) > 1
            THEN 'wrong_account'
        WHEN net_amount <> 0 THEN 'unequal'
        WHEN max(transaction_date) FILTER (NOT is_out) - max(transaction_date) FILTER (is_out)
            NOT BETWEEN 0 AND 3 THEN 'off_date'
        ELSE 'matched'
    END AS status
FROM transfer_legs
GROUP BY transfer_ref
