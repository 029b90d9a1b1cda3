-- Periods holding all four required types, with their filer row counts.
WITH present AS (
    SELECT year, period FROM (
        SELECT DISTINCT year, period, 'filer' AS t FROM filer_rows
        UNION ALL SELECT DISTINCT year, period, 'contrib' FROM contribution_rows
        UNION ALL SELECT DISTINCT year, period, 'receipt' FROM receipt_rows
        UNION ALL SELECT DISTINCT year, period, 'expense' FROM expense_rows) p
    GROUP BY year, period HAVING count(DISTINCT t) = 4
)
SELECT p.year, p.period, (SELECT count(*) FROM filer_rows f WHERE f.year = p.year AND f.period = p.period)
       AS n_filer_rows
FROM present p
