SELECT
    'stg_' || feed AS table_name,
    source_file,
    if(arrived_at < TIMESTAMPTZ '2025-10-15 00:00:00+00', 1, 2) AS run_no,
    count(*) AS row_count
FROM landed_lines
GROUP BY ALL
