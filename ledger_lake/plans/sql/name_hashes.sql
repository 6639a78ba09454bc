-- HMAC-SHA256 of every staged name under the sample key and under its successor.
WITH secrets (generation, key_hex) AS (
    VALUES ('old', hex(encode('test_salt'))), ('new', sha256(repeat('rotated_', 9)))
),
pads AS (
    SELECT
        generation,
        [('0x' || substr(rpad(key_hex, 128, '0'), 2 * i + 1, 2))::INT FOR i IN range(64)] AS block,
        unhex(array_to_string([printf('%02x', xor(b, 54)) FOR b IN block], '')) AS inner_pad,
        unhex(array_to_string([printf('%02x', xor(b, 92)) FOR b IN block], '')) AS outer_pad
    FROM secrets
),
hashed AS (
    SELECT name, generation, sha256(outer_pad || unhex(sha256(inner_pad || encode(name)))) AS hash
    FROM pads, (
        SELECT DISTINCT trim(unnest([first_name, last_name]), ' ') AS name FROM stg_customers
    )
)
SELECT
    name,
    any_value(hash) FILTER (generation = 'old') AS old_hash,
    any_value(hash) FILTER (generation = 'new') AS new_hash
FROM hashed
GROUP BY name
