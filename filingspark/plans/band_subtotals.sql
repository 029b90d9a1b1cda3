-- Boxes 2 and 3 per filer, complete period and band.
WITH present AS (
    SELECT year, period FROM (
        SELECT DISTINCT year, period, 'filer' AS t FROM filer_rows
        UNION ALL SELECT DISTINCT year, period, 'contrib' FROM contribution_rows
        UNION ALL SELECT DISTINCT year, period, 'receipt' FROM receipt_rows
        UNION ALL SELECT DISTINCT year, period, 'expense' FROM expense_rows) p
    GROUP BY year, period HAVING count(DISTINCT t) = 4
),
c AS (
    SELECT r.year, r.period, r.filerid, section,
           CAST(contamt1 AS DECIMAL(18,2)) AS a1, CAST(contamt2 AS DECIMAL(18,2)) AS a2,
           CAST(contamt3 AS DECIMAL(18,2)) AS a3
    FROM contribution_rows r JOIN present USING (year, period)
    WHERE filerid IS NOT NULL AND filerid <> ''
      AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$'))
      AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$'))
      AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
),
slots AS (
    SELECT year, period, filerid, section, a1 AS amt FROM c
    UNION ALL SELECT year, period, filerid, section, a2 FROM c
    UNION ALL SELECT year, period, filerid, section, a3 FROM c
),
banded AS (
    SELECT year, period, filerid,
           CASE WHEN section IN ('IA', 'IB') THEN '50_to_250' ELSE 'over_250' END AS band,
           section IN ('IA', 'IC') AS is_pac, amt
    FROM slots WHERE section IN ('IA', 'IB', 'IC', 'ID')
)
SELECT year, period, filerid, band,
       CAST(coalesce(sum(amt) FILTER (WHERE is_pac), 0) AS DECIMAL(18,2)) AS pac,
       CAST(coalesce(sum(amt) FILTER (WHERE NOT is_pac), 0) AS DECIMAL(18,2)) AS other,
       CAST(coalesce(sum(amt) FILTER (WHERE is_pac), 0) + coalesce(sum(amt) FILTER (WHERE NOT is_pac), 0)
            AS DECIMAL(18,2)) AS subtotal
FROM banded GROUP BY 1, 2, 3, 4
