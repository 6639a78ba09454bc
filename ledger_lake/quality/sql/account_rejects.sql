SELECT *
FROM (
    SELECT
        s.*,
        concat_ws(
            ',',
            if(trim(account_id, ' ') <> '', NULL, 'account_id'),
            if(trim(customer_id, ' ') <> '', NULL, 'customer_id'),
            if(
                lower(trim(account_type, ' ')) IN ('savings', 'checking', 'loan', 'investment'),
                NULL,
                'account_type'
            ),
            if(
                TRY_CAST(regexp_extract(opening_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) IS NULL,
                'opening_date',
                NULL
            ),
            if(balance IS NULL, 'balance', NULL)
        ) AS reasons,
        EXISTS (
            SELECT 1 FROM int_accounts AS kept WHERE kept.account_id = trim(s.account_id, ' ')
        ) AS account_survives
    FROM stg_accounts AS s
)
WHERE reasons <> ''
