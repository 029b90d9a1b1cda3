-- Rejected rows with the first amount column whose text is not money.
SELECT 'filer' AS filing_type, year, period, filerid, source_file, line_no,
       CASE WHEN NOT (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'beginning' WHEN NOT (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'monetary' WHEN NOT (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'inkind' END AS bad_column,
       CASE WHEN NOT (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN beginning WHEN NOT (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN monetary WHEN NOT (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN inkind END AS bad_value
FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND NOT ((beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$')))
UNION ALL
SELECT 'contrib' AS filing_type, year, period, filerid, source_file, line_no,
       CASE WHEN NOT (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'contamt1' WHEN NOT (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'contamt2' WHEN NOT (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'contamt3' END AS bad_column,
       CASE WHEN NOT (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN contamt1 WHEN NOT (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN contamt2 WHEN NOT (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN contamt3 END AS bad_value
FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND NOT ((contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$')))
UNION ALL
SELECT 'receipt' AS filing_type, year, period, filerid, source_file, line_no,
       CASE WHEN NOT (recamt IS NULL OR regexp_matches(recamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'recamt' END AS bad_column,
       CASE WHEN NOT (recamt IS NULL OR regexp_matches(recamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN recamt END AS bad_value
FROM receipt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND NOT ((recamt IS NULL OR regexp_matches(recamt, '^-?[0-9]+(\.[0-9]{1,2})?$')))
UNION ALL
SELECT 'expense' AS filing_type, year, period, filerid, source_file, line_no,
       CASE WHEN NOT (expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'expamt' END AS bad_column,
       CASE WHEN NOT (expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN expamt END AS bad_value
FROM expense_rows WHERE filerid IS NOT NULL AND filerid <> '' AND NOT ((expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$')))
UNION ALL
SELECT 'debt' AS filing_type, year, period, filerid, source_file, line_no,
       CASE WHEN NOT (dbtamt IS NULL OR regexp_matches(dbtamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN 'dbtamt' END AS bad_column,
       CASE WHEN NOT (dbtamt IS NULL OR regexp_matches(dbtamt, '^-?[0-9]+(\.[0-9]{1,2})?$')) THEN dbtamt END AS bad_value
FROM debt_rows WHERE filerid IS NOT NULL AND filerid <> '' AND NOT ((dbtamt IS NULL OR regexp_matches(dbtamt, '^-?[0-9]+(\.[0-9]{1,2})?$')))
