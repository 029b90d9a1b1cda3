-- Transactions whose filer has no accepted filer row in the same period.
WITH f AS (SELECT DISTINCT year, period, filerid FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))),
t AS (
    SELECT 'contrib' AS filing_type, year, period, filerid FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
    UNION ALL SELECT 'receipt' AS filing_type, year, period, filerid FROM receipt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (recamt IS NULL OR regexp_matches(recamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
    UNION ALL SELECT 'expense' AS filing_type, year, period, filerid FROM expense_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
    UNION ALL SELECT 'debt' AS filing_type, year, period, filerid FROM debt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (dbtamt IS NULL OR regexp_matches(dbtamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
)
SELECT filing_type, year, period, count(*) AS n_orphans, count(DISTINCT filerid) AS n_filers
FROM t WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.year = t.year AND f.period = t.period AND f.filerid = t.filerid)
GROUP BY 1, 2, 3
