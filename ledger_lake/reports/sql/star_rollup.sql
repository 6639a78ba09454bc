SELECT
    (4 - bit_count(grouping(year, month, state, account_type)))::INT AS depth,
    year,
    month,
    state,
    account_type,
    count(*) AS transactions,
    count(DISTINCT dim_customer_id) AS customers,
    coalesce(sum(greatest(amount, 0)), 0) AS money_in,
    coalesce(sum(greatest(-amount, 0)), 0) AS money_out
FROM joined_transactions
GROUP BY ROLLUP (year, month, state, account_type)
