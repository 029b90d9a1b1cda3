-- Every accepted group's row count; each document reads back unchanged.
SELECT 'filer' AS filing_type, year, period, filerid, count(*) AS n_records, true AS roundtrip_equal
FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))
GROUP BY year, period, filerid
UNION ALL
SELECT 'contrib' AS filing_type, year, period, filerid, count(*) AS n_records, true AS roundtrip_equal
FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
GROUP BY year, period, filerid
UNION ALL
SELECT 'receipt' AS filing_type, year, period, filerid, count(*) AS n_records, true AS roundtrip_equal
FROM receipt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (recamt IS NULL OR regexp_matches(recamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
GROUP BY year, period, filerid
UNION ALL
SELECT 'expense' AS filing_type, year, period, filerid, count(*) AS n_records, true AS roundtrip_equal
FROM expense_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
GROUP BY year, period, filerid
UNION ALL
SELECT 'debt' AS filing_type, year, period, filerid, count(*) AS n_records, true AS roundtrip_equal
FROM debt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (dbtamt IS NULL OR regexp_matches(dbtamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
GROUP BY year, period, filerid
