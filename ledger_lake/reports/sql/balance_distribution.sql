WITH sorted AS (
    SELECT
        account_type,
        count(*) AS n,
        list(balance ORDER BY balance) AS balances,
        list(balance ORDER BY balance DESC) FILTER (balance > 0) AS deposits,
        count(*) FILTER (balance < 0) AS negative_accounts
    FROM int_accounts
    GROUP BY account_type
)
SELECT
    account_type,
    n AS accounts,
    list_sum(balances) AS total_balance,
    negative_accounts,
    balances[(n * 10 + 99) // 100] AS p10,
    balances[(n * 50 + 99) // 100] AS p50,
    balances[(n * 90 + 99) // 100] AS p90,
    balances[(n * 99 + 99) // 100] AS p99,
    list_sum(deposits[:(len(deposits) + 99) // 100])::DOUBLE / list_sum(deposits)::DOUBLE
        AS top_percent_share
FROM sorted
