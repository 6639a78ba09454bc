SELECT sha256(customer_id) AS dim_customer_id, * EXCLUDE (address)
FROM int_customers
