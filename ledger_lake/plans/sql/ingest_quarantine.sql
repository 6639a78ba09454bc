SELECT
    feed,
    source_file,
    line,
    CASE
        WHEN len(cells) <> header_cells THEN 'field_count'
        WHEN feed <> 'customers' AND cells[5] NOTNULL AND fifth_as_money ISNULL THEN 'bad_number'
        WHEN feed = 'customers' AND cells[4] NOTNULL AND fourth_as_day ISNULL THEN 'bad_date'
    END AS reason
FROM landed_lines
WHERE reason IS NOT NULL
