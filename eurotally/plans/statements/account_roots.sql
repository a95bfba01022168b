-- The top account of each account: the end of its chain of parents, or the smallest account on its cycle.
WITH RECURSIVE links AS (
    SELECT account_id,
           if(parent_account_id IN (SELECT account_id FROM accounts), parent_account_id, account_id) AS above
    FROM accounts
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.account_id, l.above FROM reach r JOIN links l ON l.account_id = r.above
)
SELECT account_id, min(above) AS root_account_id
FROM reach
WHERE above IN (SELECT account_id FROM reach WHERE account_id = above)
GROUP BY account_id
