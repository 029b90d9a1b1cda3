-- Per filer and period the last filer row in file order, with row counts.
WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY year, period, filerid ORDER BY source_file DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY year, period, filerid) AS n_rows,
           count(*) FILTER (WHERE ammend = 'Y') OVER (PARTITION BY year, period, filerid) AS n_amended
    FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))
)
SELECT year, period, filerid, n_rows, n_amended, ammend,
       CAST(beginning AS DECIMAL(18,2)) AS beginning, CAST(monetary AS DECIMAL(18,2)) AS monetary,
       CAST(inkind AS DECIMAL(18,2)) AS inkind
FROM f WHERE rn = 1
