WITH RECURSIVE versions AS (
    SELECT DISTINCT
        customer_id,
        nullif(lower(first_name), '') AS given_name,
        nullif(lower(last_name), '') AS surname,
        nullif(date_of_birth, DATE '1900-01-01') AS born,
        nullif(lower(address), '') AS street
    FROM customer_deliveries
),
links (near, far) AS (
    SELECT one.customer_id, other.customer_id
    FROM versions AS one
    JOIN versions AS other USING (given_name, born)
    WHERE one.surname = other.surname OR one.street = other.street
),
reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM versions
    UNION
    SELECT customer_id, far FROM reachable JOIN links ON near = other_id
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
