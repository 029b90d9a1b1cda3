-- Item A: sum of beginning per filer and complete period.
WITH present AS (
    SELECT year, period FROM (
        SELECT DISTINCT year, period, 'filer' AS t FROM filer_rows
        UNION ALL SELECT DISTINCT year, period, 'contrib' FROM contribution_rows
        UNION ALL SELECT DISTINCT year, period, 'receipt' FROM receipt_rows
        UNION ALL SELECT DISTINCT year, period, 'expense' FROM expense_rows) p
    GROUP BY year, period HAVING count(DISTINCT t) = 4
)
SELECT r.year, r.period, r.filerid, CAST(sum(CAST(beginning AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amt_brought_fwd
FROM filer_rows r JOIN present USING (year, period)
WHERE filerid IS NOT NULL AND filerid <> ''
  AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$'))
  AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$'))
  AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))
GROUP BY 1, 2, 3
