WITH cells AS (
    SELECT
        date_trunc('week', make_timestamp(epoch_us(ingestion_timestamp)))::DATE AS week_start,
        lower(transaction_type) AS bucket,
        count(*) AS n
    FROM stg_transactions
    GROUP BY ALL
),
weeks AS (SELECT week_start, sum(n)::BIGINT AS row_count FROM cells GROUP BY week_start),
buckets AS (
    SELECT bucket, count(*) OVER () AS b, (sum(n) + 0.5) / (sum(sum(n)) OVER () + 0.5 * b) AS q
    FROM cells
    GROUP BY bucket
),
shares AS (
    SELECT weeks.*, q, (coalesce(n, 0) + 0.5) / (row_count + 0.5 * b) AS p
    FROM weeks
    JOIN buckets ON true
    LEFT JOIN cells
        ON cells.week_start = weeks.week_start AND cells.bucket IS NOT DISTINCT FROM buckets.bucket
)
SELECT week_start, row_count, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
