WITH counts (table_name, staged, accepted, written) AS (
    VALUES
        (
            'int_customers',
            (SELECT count(*) FROM stg_customers),
            (SELECT count(*) FROM customer_deliveries),
            (SELECT count(*) FROM int_customers)
        ),
        (
            'int_accounts',
            (SELECT count(*) FROM stg_accounts),
            (SELECT count(*) FROM valid_account_deliveries),
            (SELECT count(*) FROM int_accounts)
        ),
        (
            'int_transactions',
            (SELECT count(*) FROM stg_transactions),
            (SELECT count(*) FROM transaction_deliveries),
            (SELECT count(*) FROM int_transactions)
        )
)
SELECT
    table_name,
    staged AS staged_rows,
    staged - accepted AS rejected_rows,
    accepted - written AS superseded_rows,
    written AS written_rows
FROM counts
