-- Accepted contrib rows with typed amounts.
SELECT filerid, eyear, cycle, section, contributor, address1, address2, city, state, zipcode, occupation, ename, eaddress1, eaddress2, ecity, estate, ezipcode, contdate1, contdate2, contdate3, contdesc, year, period, source_file, CAST(contamt1 AS DECIMAL(18,2)) AS contamt1, CAST(contamt2 AS DECIMAL(18,2)) AS contamt2, CAST(contamt3 AS DECIMAL(18,2)) AS contamt3, line_no, exported_at
FROM contribution_rows
WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
