WITH judged AS (
    SELECT
        'stg_' || feed AS table_name,
        file_name,
        last_file,
        file_name > coalesce(last_file, '') AS taken,
        (SELECT count(*) FROM landed_lines WHERE source_file = file_name) AS line_count
    FROM landed_files
    LEFT JOIN ingest_marks AS marks ON marks.table_name = 'stg_' || feed
)
SELECT
    table_name,
    file_name,
    taken,
    if(taken, line_count, 0) AS rows_appended,
    coalesce(max(file_name) FILTER (taken) OVER (PARTITION BY table_name), last_file) AS new_mark
FROM judged
