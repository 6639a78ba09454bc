WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY account_type) AS holders
    FROM (SELECT DISTINCT customer_id, account_type FROM int_accounts)
)
SELECT
    this.account_type,
    other.account_type AS other_type,
    this.holders,
    count(*) AS both_holders,
    both_holders / this.holders AS confidence,
    confidence * (SELECT count(DISTINCT customer_id) FROM held) / other.holders AS lift
FROM held AS this
JOIN held AS other
    ON other.customer_id = this.customer_id AND other.account_type <> this.account_type
GROUP BY this.account_type, other.account_type, this.holders, other.holders
