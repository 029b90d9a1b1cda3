-- Attributes of each filer's last accepted filer row (year, period as numbers, then file and line).
WITH a AS (
    SELECT *, row_number() OVER (PARTITION BY filerid
        ORDER BY TRY_CAST(year AS INTEGER) DESC, TRY_CAST(period AS INTEGER) DESC,
                 source_file DESC, line_no DESC) AS rn
    FROM filer_rows
    WHERE filerid IS NOT NULL AND filerid <> ''
      AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$'))
      AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$'))
      AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))
)
SELECT filerid, filername, filertype, address1, address2, city, county, state, zipcode,
       office, party, district, phone
FROM a WHERE rn = 1
