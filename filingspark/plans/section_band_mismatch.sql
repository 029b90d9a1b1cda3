-- Contribution rows outside their section's dollar band.
WITH c AS (
    SELECT *, CASE WHEN contamt1 IS NULL AND contamt2 IS NULL AND contamt3 IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(contamt1 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt2 AS DECIMAL(18,2)), 0)
                   + coalesce(TRY_CAST(contamt3 AS DECIMAL(18,2)), 0) END AS row_total
    FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
)
SELECT year, period, filerid, section, source_file, line_no, row_total,
       CASE WHEN section IN ('IA', 'IB') THEN '50_to_250' ELSE 'over_250' END AS expected
FROM c
WHERE row_total IS NOT NULL AND (
      (section IN ('IA', 'IB') AND NOT (row_total > 50 AND row_total <= 250))
   OR (section IN ('IC', 'ID') AND NOT (row_total > 250)))
