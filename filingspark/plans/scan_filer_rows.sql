-- Accepted filer rows with typed amounts.
SELECT filerid, eyear, cycle, ammend, terminate, filertype, filername, office, district, party, address1, address2, city, state, zipcode, county, phone, year, period, source_file, CAST(beginning AS DECIMAL(18,2)) AS beginning, CAST(monetary AS DECIMAL(18,2)) AS monetary, CAST(inkind AS DECIMAL(18,2)) AS inkind, line_no, exported_at
FROM filer_rows
WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))
