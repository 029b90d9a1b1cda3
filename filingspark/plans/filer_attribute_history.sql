-- Versions of each filer's attributes with validity ranges.
WITH f AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR NOT (filername IS NOT DISTINCT FROM lag(filername) OVER w AND filertype IS NOT DISTINCT FROM lag(filertype) OVER w AND address1 IS NOT DISTINCT FROM lag(address1) OVER w AND address2 IS NOT DISTINCT FROM lag(address2) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND county IS NOT DISTINCT FROM lag(county) OVER w AND state IS NOT DISTINCT FROM lag(state) OVER w AND zipcode IS NOT DISTINCT FROM lag(zipcode) OVER w AND office IS NOT DISTINCT FROM lag(office) OVER w AND party IS NOT DISTINCT FROM lag(party) OVER w AND district IS NOT DISTINCT FROM lag(district) OVER w AND phone IS NOT DISTINCT FROM lag(phone) OVER w) THEN 1 ELSE 0 END AS start
    FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))
    WINDOW w AS (PARTITION BY filerid ORDER BY TRY_CAST(year AS INTEGER), TRY_CAST(period AS INTEGER), source_file, line_no)
),
v AS (
    SELECT *, sum(start) OVER (PARTITION BY filerid ORDER BY TRY_CAST(year AS INTEGER), TRY_CAST(period AS INTEGER),
                               source_file, line_no ROWS UNBOUNDED PRECEDING) AS version
    FROM f
)
SELECT filerid, CAST(version AS INTEGER) AS version, year AS from_year, period AS from_period,
       lead(year) OVER (PARTITION BY filerid ORDER BY version) AS to_year,
       lead(period) OVER (PARTITION BY filerid ORDER BY version) AS to_period,
       lead(version) OVER (PARTITION BY filerid ORDER BY version) IS NULL AS is_current,
       filername, filertype, address1, address2, city, county, state, zipcode, office, party, district, phone
FROM v WHERE start = 1
