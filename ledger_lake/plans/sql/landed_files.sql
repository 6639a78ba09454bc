-- The landing files that belong to a feed.
SELECT *, regexp_extract(file_name, '^(accounts|customers|transactions)', 1) AS feed
FROM landing_files
WHERE regexp_full_match(file_name, '(accounts|customers|transactions).*\.csv')
