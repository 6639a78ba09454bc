WITH RECURSIVE shares AS (
    SELECT
        payer,
        payee,
        sum(sent)::DOUBLE / (sum(sum(sent)) OVER (PARTITION BY payer))::DOUBLE AS share
    FROM transfers_between_accounts
    GROUP BY payer, payee
),
nodes AS (
    SELECT account_id, count(*) OVER () AS n, account_id IN (SELECT payer FROM shares) AS pays
    FROM (SELECT DISTINCT unnest([payer, payee]) AS account_id FROM shares)
),
scores (step, account_id, score) AS (
    SELECT 0, account_id, 1 / n FROM nodes
    UNION ALL
    SELECT
        step + 1,
        account_id,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(pays, 0, score)) OVER () / n)
    FROM scores
    JOIN nodes USING (account_id)
    LEFT JOIN (
        SELECT payee, sum(score * share) AS inflow
        FROM scores
        JOIN shares ON payer = account_id
        GROUP BY payee
    ) ON payee = account_id
    WHERE step < 10
)
SELECT account_id, score, (SELECT count(*) FROM shares WHERE payee = account_id) AS payers
FROM scores
WHERE step = 10
