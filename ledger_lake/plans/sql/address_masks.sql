-- The masked form of every staged address.
SELECT
    clear,
    if(
        length(clear) <= 4,
        repeat('*', length(clear)),
        left(clear, 2) || repeat('*', length(clear) - 4) || right(clear, 2)
    ) AS masked
FROM (SELECT DISTINCT trim(address, ' ') AS clear FROM stg_customers)
