-- Accepted expense rows with typed amounts.
SELECT filerid, eyear, cycle, expname, address1, address2, city, state, zipcode, expdate, expdesc, year, period, source_file, CAST(expamt AS DECIMAL(18,2)) AS expamt, line_no, exported_at
FROM expense_rows
WHERE filerid IS NOT NULL AND filerid <> '' AND (expamt IS NULL OR regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
