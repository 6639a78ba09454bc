WITH faults AS (
    SELECT
        count(*) AS checked,
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM int_accounts))
            AS customer_without_account,
        count(*) FILTER (date_of_birth > DATE '2025-11-09') AS customer_born_in_future,
        count(*) FILTER (length(zip_code) NOT IN (5, 9)) AS customer_zip_length
    FROM int_customers
    UNION ALL BY NAME
    SELECT
        count(*) AS checked,
        count(*) FILTER (dim_customer_id IS NULL) AS account_without_customer,
        count(*) FILTER (opening_date < date_of_birth) AS account_before_birth
    FROM int_accounts
    LEFT JOIN dim_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT
        count(*) AS checked,
        count(*) FILTER (dim_account_id IS NULL) AS transaction_without_account,
        count(*) FILTER (transaction_date < opening_date) AS transaction_before_opening,
        count(*) FILTER (transaction_date > DATE '2025-11-09') AS transaction_in_future
    FROM joined_transactions
)
SELECT check_name, checked, failed, failed = 0 AS passed
FROM (UNPIVOT faults ON * EXCLUDE (checked) INTO NAME check_name VALUE failed)
