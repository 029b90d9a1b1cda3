-- Required filing types absent from each period that has any required rows.
WITH present AS (
    SELECT DISTINCT year, period, 'filer' AS filing_type FROM filer_rows
    UNION ALL SELECT DISTINCT year, period, 'contrib' FROM contribution_rows
    UNION ALL SELECT DISTINCT year, period, 'receipt' FROM receipt_rows
    UNION ALL SELECT DISTINCT year, period, 'expense' FROM expense_rows
),
periods AS (SELECT DISTINCT year, period FROM present),
required AS (SELECT * FROM (VALUES ('filer'), ('contrib'), ('receipt'), ('expense')) t(filing_type))
SELECT p.year, p.period, r.filing_type
FROM periods p CROSS JOIN required r
WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.year = p.year AND x.period = p.period
                  AND x.filing_type = r.filing_type)
