WITH headers AS (
    SELECT
        feed,
        file_name AS source_file,
        string_split(
            CASE feed
                WHEN 'accounts' THEN 'account_id,customer_id,account_type,opening_date,balance'
                WHEN 'customers'
                    THEN 'customer_id,first_name,last_name,date_of_birth,address,city,state,zip'
                ELSE
                    'transaction_id,account_id,transaction_date,transaction_type,amount,description'
            END,
            ','
        ) AS fields,
        string_split(lower(header_line), ',') AS names,
        (SELECT count(*) FROM landed_lines AS l WHERE l.source_file = file_name) AS row_count
    FROM landed_files
),
places AS (
    SELECT *, unnest(generate_series(1, greatest(len(fields), len(names))))::INT AS place
    FROM headers
)
SELECT
    feed,
    source_file,
    place AS position,
    fields[place] AS declared,
    trim(names[place], ' "') AS found,
    CASE
        WHEN found IS NULL THEN 'missing'
        WHEN list_contains(fields, found) THEN 'moved'
        WHEN declared IS NULL THEN 'added'
        ELSE 'renamed'
    END AS drift,
    row_count
FROM places
WHERE declared IS DISTINCT FROM found
