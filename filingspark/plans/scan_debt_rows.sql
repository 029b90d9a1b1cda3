-- Accepted debt rows with typed amounts.
SELECT filerid, eyear, cycle, dbtname, address1, address2, city, state, zipcode, dbtdate, dbtdesc, year, period, source_file, CAST(dbtamt AS DECIMAL(18,2)) AS dbtamt, line_no, exported_at
FROM debt_rows
WHERE filerid IS NOT NULL AND filerid <> '' AND (dbtamt IS NULL OR regexp_matches(dbtamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
