-- Accounts (by id and trimmed name) with more than one version.
SELECT account_id, trim(account_name, ' ') AS account_name, count(*) AS versions
FROM accounts
GROUP BY ALL
HAVING count(*) > 1
ORDER BY account_id, account_name
