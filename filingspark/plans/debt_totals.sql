-- Debts per filer and period over accepted rows.
SELECT year, period, filerid, count(*) AS n_debts,
       CAST(sum(CAST(dbtamt AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_debt,
       CAST(max(CAST(dbtamt AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS max_debt
FROM debt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (dbtamt IS NULL OR regexp_matches(dbtamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
GROUP BY 1, 2, 3
