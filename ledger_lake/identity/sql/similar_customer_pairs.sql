WITH people AS (
    SELECT customer_id, date_of_birth, lower(first_name || ' ' || last_name) AS name, zip_code
    FROM customer_deliveries
    WHERE recency = 1
        AND date_of_birth <> DATE '1900-01-01'
        AND first_name <> ''
        AND last_name <> ''
),
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
compared AS (
    SELECT
        one.customer_id,
        other.customer_id AS other_customer_id,
        array_to_string(list_sort(list_distinct(split(one.name || other.name, ''))), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS single_bytes,
        levenshtein(
            translate(one.name, letters, single_bytes), translate(other.name, letters, single_bytes)
        )::INT AS distance,
        coalesce(one.zip_code = other.zip_code AND one.zip_code <> '', false) AS same_zip
    FROM people AS one
    JOIN people AS other
        ON other.date_of_birth = one.date_of_birth AND other.customer_id > one.customer_id
)
SELECT customer_id, other_customer_id, distance, same_zip
FROM compared
WHERE distance <= 2
