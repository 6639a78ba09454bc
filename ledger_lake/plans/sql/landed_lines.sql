-- The non-blank lines of those files, cut into cells. Quotes are removed and empty cells are null.
SELECT
    feed,
    file_name AS source_file,
    arrived_at,
    line,
    len(regexp_extract_all(header_line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)) AS header_cells,
    [
        nullif(if(cell LIKE '"%"', regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS cells,
    TRY_CAST(cells[5] AS DECIMAL(38, 22)) AS fifth_as_money,
    TRY_CAST(regexp_extract(cells[4], '^\d{4}-\d{2}-\d{2}$') AS DATE) AS fourth_as_day
FROM landing_lines
JOIN landed_files USING (file_name)
WHERE trim(line, ' ') <> ''
