WITH classed AS (
    SELECT source_file, amount, if(recency = 1, 'kept', 'superseded') AS fate
    FROM transaction_deliveries
    UNION ALL
    SELECT source_file, coalesce(amount, 0), 'no_id'
    FROM stg_transactions
    WHERE coalesce(trim(transaction_id, ' '), '') = ''
)
SELECT
    source_file,
    count(*) AS staged_rows,
    sum(amount) AS staged_amount,
    count(*) FILTER (fate = 'no_id') AS no_id_rows,
    sum(if(fate = 'no_id', amount, 0)) AS no_id_amount,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    sum(if(fate = 'superseded', amount, 0)) AS superseded_amount,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    sum(if(fate = 'kept', amount, 0)) AS kept_amount
FROM classed
GROUP BY source_file
