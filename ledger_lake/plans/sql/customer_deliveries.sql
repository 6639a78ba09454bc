-- Every staged customer row with an id, cleansed but in clear. The newest has recency 1.
SELECT
    trim(s.customer_id, ' ') AS customer_id,
    trim(s.first_name, ' ') AS first_name,
    trim(s.last_name, ' ') AS last_name,
    s.date_of_birth,
    trim(s.address, ' ') AS address,
    trim(s.city, ' ') AS city,
    trim(s.state, ' ') AS state,
    regexp_replace(s.zip, '[^0-9]', '', 'g') AS zip_code,
    s.ingestion_timestamp,
    row_number() OVER (
        PARTITION BY trim(s.customer_id, ' ')
        ORDER BY
            s.ingestion_timestamp DESC, s.source_file DESC, s.customer_id DESC, s.first_name DESC,
            s.last_name DESC, s.date_of_birth DESC, s.address DESC, s.city DESC, s.state DESC,
            s.zip DESC
    ) AS recency
FROM stg_customers AS s
WHERE trim(s.customer_id, ' ') <> ''
