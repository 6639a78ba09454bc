WITH used AS (
    SELECT DISTINCT account_id, date_trunc('month', transaction_date)::DATE AS used_in
    FROM int_transactions
),
counted AS (
    SELECT
        date_trunc('month', opening_date)::DATE AS cohort_month,
        month_start,
        date_diff('month', opening_date, month_start)::INT AS months_since,
        count(*) AS cohort_size,
        count(used_in) AS active_accounts
    FROM int_accounts AS a
    JOIN months_of_year ON opening_date <= last_day(month_start)
    LEFT JOIN used ON used.account_id = a.account_id AND used_in = month_start
    GROUP BY ALL
)
SELECT *, active_accounts / cohort_size AS active_share
FROM counted
