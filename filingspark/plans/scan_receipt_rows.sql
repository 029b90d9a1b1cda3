-- Accepted receipt rows with typed amounts.
SELECT filerid, eyear, cycle, recname, address1, address2, city, state, zipcode, recdesc, recdate, year, period, source_file, CAST(recamt AS DECIMAL(18,2)) AS recamt, line_no, exported_at
FROM receipt_rows
WHERE filerid IS NOT NULL AND filerid <> '' AND (recamt IS NULL OR regexp_matches(recamt, '^-?[0-9]+(\.[0-9]{1,2})?$'))
