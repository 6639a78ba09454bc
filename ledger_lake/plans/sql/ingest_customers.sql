SELECT
    cells[1] AS customer_id,
    cells[2] AS first_name,
    cells[3] AS last_name,
    fourth_as_day AS date_of_birth,
    cells[5] AS address,
    cells[6] AS city,
    cells[7] AS state,
    cells[8] AS zip,
    source_file
FROM landed_lines
WHERE feed = 'customers'
