SELECT
    to_timestamp((floor(epoch(ingestion_timestamp) / 86400) - days_back) * 86400) AS window_start,
    count(*) AS row_count,
    count(*) - count(nullif(trim(transaction_id, ' '), '')) AS missing_ids,
    count(*) - count(nullif(trim(account_id, ' '), '')) AS missing_accounts,
    count(*) - count(TRY_CAST(regexp_extract(transaction_date, '^\d{4}-\d{2}-\d{2}$') AS DATE))
        AS bad_dates,
    count(*) - count(transaction_type) AS null_types,
    count(*) - count(amount) AS null_amounts
FROM (SELECT *, unnest(range(7)) AS days_back FROM stg_transactions)
GROUP BY window_start
