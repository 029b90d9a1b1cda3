-- Spending per filer, year and payee with the payee's share.
WITH e AS (
    SELECT filerid, year, upper(trim(regexp_replace(expname, '\s+', ' ', 'g'))) AS payee_key, CAST(expamt AS DECIMAL(18,2)) AS amt
    FROM expense_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND expname IS NOT NULL AND expamt IS NOT NULL
),
g AS (SELECT filerid, year, payee_key, CAST(sum(amt) AS DECIMAL(18,2)) AS total, count(*) AS n_rows FROM e GROUP BY 1, 2, 3),
y AS (SELECT filerid, year, sum(total) AS yt FROM g GROUP BY 1, 2)
SELECT g.*, CASE WHEN y.yt <> 0 THEN CAST(g.total AS DOUBLE) / CAST(y.yt AS DOUBLE) END AS share
FROM g JOIN y USING (filerid, year)
