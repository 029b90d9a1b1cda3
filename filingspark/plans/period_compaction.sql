-- Rows and summed amounts per filing type, year and period of accepted rows.
SELECT 'filer' AS filing_type, year, period, count(*) AS n_rows,
       CAST(sum(CASE WHEN beginning IS NOT NULL OR monetary IS NOT NULL OR inkind IS NOT NULL THEN coalesce(CAST(beginning AS DECIMAL(18,2)), 0) + coalesce(CAST(monetary AS DECIMAL(18,2)), 0) + coalesce(CAST(inkind AS DECIMAL(18,2)), 0) END) AS DECIMAL(18,2)) AS amount_total
FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY year, period
UNION ALL
SELECT 'contrib' AS filing_type, year, period, count(*) AS n_rows,
       CAST(sum(CASE WHEN contamt1 IS NOT NULL OR contamt2 IS NOT NULL OR contamt3 IS NOT NULL THEN coalesce(TRY_CAST(contamt1 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt2 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt3 AS DECIMAL(18,2)), 0) END) AS DECIMAL(18,2)) AS amount_total
FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY year, period
UNION ALL
SELECT 'receipt' AS filing_type, year, period, count(*) AS n_rows,
       CAST(sum(CASE WHEN recamt IS NOT NULL THEN coalesce(CAST(recamt AS DECIMAL(18,2)), 0) END) AS DECIMAL(18,2)) AS amount_total
FROM receipt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (recamt IS NULL OR regexp_matches(recamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY year, period
UNION ALL
SELECT 'expense' AS filing_type, year, period, count(*) AS n_rows,
       CAST(sum(CASE WHEN expamt IS NOT NULL THEN coalesce(CAST(expamt AS DECIMAL(18,2)), 0) END) AS DECIMAL(18,2)) AS amount_total
FROM expense_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY year, period
UNION ALL
SELECT 'debt' AS filing_type, year, period, count(*) AS n_rows,
       CAST(sum(CASE WHEN dbtamt IS NOT NULL THEN coalesce(CAST(dbtamt AS DECIMAL(18,2)), 0) END) AS DECIMAL(18,2)) AS amount_total
FROM debt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (dbtamt IS NULL OR regexp_matches(dbtamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) GROUP BY year, period
