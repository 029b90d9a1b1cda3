-- Periods, contributions and expenses per filer and year.
WITH f AS (SELECT filerid, year, count(DISTINCT period) AS n_periods FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY 1, 2),
c AS (
    SELECT *, CASE WHEN contamt1 IS NULL AND contamt2 IS NULL AND contamt3 IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(contamt1 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt2 AS DECIMAL(18,2)), 0)
                   + coalesce(TRY_CAST(contamt3 AS DECIMAL(18,2)), 0) END AS row_total
    FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
),
cc AS (SELECT filerid, year, count(*) AS n_contrib, CAST(sum(row_total) AS DECIMAL(18,2)) AS contrib_total FROM c GROUP BY 1, 2),
e AS (SELECT filerid, year, count(*) AS n_expense, CAST(sum(CAST(expamt AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS expense_total
      FROM expense_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY 1, 2),
k AS (SELECT filerid, year FROM f UNION SELECT filerid, year FROM cc UNION SELECT filerid, year FROM e)
SELECT k.filerid, k.year, coalesce(f.n_periods, 0) AS n_periods, coalesce(cc.n_contrib, 0) AS n_contrib,
       cc.contrib_total, coalesce(e.n_expense, 0) AS n_expense, e.expense_total
FROM k LEFT JOIN f USING (filerid, year) LEFT JOIN cc USING (filerid, year) LEFT JOIN e USING (filerid, year)
