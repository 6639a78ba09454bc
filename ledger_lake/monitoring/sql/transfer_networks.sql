WITH RECURSIVE links (near, far) AS (
    SELECT payer, payee FROM transfers_between_accounts
    UNION SELECT payee, payer FROM transfers_between_accounts
),
labelled (account_id, network_id) USING KEY (account_id) AS (
    SELECT DISTINCT near, near FROM links
    UNION ALL
    SELECT far, min(changed.network_id)
    FROM labelled AS changed
    JOIN links ON near = changed.account_id
    JOIN recurring.labelled AS known ON known.account_id = far
    WHERE changed.network_id < known.network_id
    GROUP BY far
),
payments AS (SELECT payer, count(*) AS paid FROM transfers_between_accounts GROUP BY payer)
SELECT
    account_id,
    network_id,
    count(*) OVER (PARTITION BY network_id) AS network_accounts,
    (sum(paid) OVER (PARTITION BY network_id))::BIGINT AS network_transfers
FROM labelled
LEFT JOIN payments ON payer = account_id
