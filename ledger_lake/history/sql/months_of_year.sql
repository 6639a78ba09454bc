SELECT (DATE '2024-10-01' + to_months(range))::DATE AS month_start
FROM range(12)
