-- Sum of positive loan balances per patron over distinct loans.
SELECT usr, CAST(sum(balance_owed) AS DECIMAL(18, 2)) AS fines_owed
FROM (SELECT DISTINCT id, usr, balance_owed FROM circulation WHERE balance_owed > 0)
GROUP BY usr
