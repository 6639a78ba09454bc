WITH lineage (table_name, source_file, loaded) AS (
    SELECT 'stg_customers', source_file, ingestion_timestamp FROM stg_customers
    UNION ALL SELECT 'stg_accounts', source_file, ingestion_timestamp FROM stg_accounts
    UNION ALL SELECT 'stg_transactions', source_file, ingestion_timestamp FROM stg_transactions
),
loaded_files AS (
    SELECT
        table_name,
        source_file,
        count(*) AS row_count,
        count(DISTINCT loaded) AS loads,
        min(loaded) AS first_loaded,
        try_strptime(regexp_extract(source_file, '_(\d{8})_\d{4}\.csv$', 1), '%Y%m%d')::DATE AS day,
        if(day IS NULL, NULL, TRY_CAST(source_file[-8:-5] AS INT)) AS number,
        make_timestamp(epoch_us(first_loaded))::DATE - day - 1 AS delay
    FROM lineage
    GROUP BY table_name, source_file
)
SELECT
    table_name,
    source_file,
    row_count,
    loads,
    first_loaded,
    EXISTS (
        SELECT 1
        FROM loaded_files AS other
        WHERE other.table_name = this.table_name
            AND other.source_file > this.source_file
            AND other.first_loaded < this.first_loaded
    ) AS out_of_order,
    if(delay < 0, 0, delay)::INT AS days_late,
    if(number = 0, 0, number - 1 - (
        SELECT coalesce(max(other.number), 0)
        FROM loaded_files AS other
        WHERE other.table_name = this.table_name
            AND other.day = this.day
            AND other.number < this.number
    )) AS missing_before
FROM loaded_files AS this
