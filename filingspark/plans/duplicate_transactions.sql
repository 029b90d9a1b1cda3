-- Rows occurring more than once with equal values in every column.
SELECT 'filer' AS filing_type, source_file, line_no, count(*) AS copies FROM filer_rows GROUP BY filerid, eyear, cycle, ammend, terminate, filertype, filername, office, district, party, address1, address2, city, state, zipcode, county, phone, beginning, monetary, inkind, year, period, source_file, line_no, exported_at HAVING count(*) > 1
UNION ALL
SELECT 'contrib' AS filing_type, source_file, line_no, count(*) AS copies FROM contribution_rows GROUP BY filerid, eyear, cycle, section, contributor, address1, address2, city, state, zipcode, occupation, ename, eaddress1, eaddress2, ecity, estate, ezipcode, contdate1, contamt1, contdate2, contamt2, contdate3, contamt3, contdesc, year, period, source_file, line_no, exported_at HAVING count(*) > 1
UNION ALL
SELECT 'receipt' AS filing_type, source_file, line_no, count(*) AS copies FROM receipt_rows GROUP BY filerid, eyear, cycle, recname, address1, address2, city, state, zipcode, recdesc, recdate, recamt, year, period, source_file, line_no, exported_at HAVING count(*) > 1
UNION ALL
SELECT 'expense' AS filing_type, source_file, line_no, count(*) AS copies FROM expense_rows GROUP BY filerid, eyear, cycle, expname, address1, address2, city, state, zipcode, expdate, expamt, expdesc, year, period, source_file, line_no, exported_at HAVING count(*) > 1
UNION ALL
SELECT 'debt' AS filing_type, source_file, line_no, count(*) AS copies FROM debt_rows GROUP BY filerid, eyear, cycle, dbtname, address1, address2, city, state, zipcode, dbtdate, dbtamt, dbtdesc, year, period, source_file, line_no, exported_at HAVING count(*) > 1
