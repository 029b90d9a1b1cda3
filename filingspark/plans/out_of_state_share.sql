-- Contribution money by home, other and unknown state per filer and year.
WITH c AS (
    SELECT *, CASE WHEN contamt1 IS NULL AND contamt2 IS NULL AND contamt3 IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(contamt1 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt2 AS DECIMAL(18,2)), 0)
                   + coalesce(TRY_CAST(contamt3 AS DECIMAL(18,2)), 0) END AS row_total
    FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
),
s AS (
    SELECT filerid, year, row_total,
           CASE WHEN state IS NULL OR trim(state) = '' THEN 'unknown'
                WHEN upper(trim(state)) = 'PA' THEN 'home' ELSE 'out' END AS kind
    FROM c WHERE section IN ('IA', 'IB', 'IC', 'ID') AND row_total IS NOT NULL
),
g AS (
    SELECT filerid, year,
           CAST(coalesce(sum(row_total), 0) AS DECIMAL(18,2)) AS total,
           CAST(coalesce(sum(row_total) FILTER (WHERE kind = 'home'), 0) AS DECIMAL(18,2)) AS home_total,
           CAST(coalesce(sum(row_total) FILTER (WHERE kind = 'out'), 0) AS DECIMAL(18,2)) AS out_total,
           CAST(coalesce(sum(row_total) FILTER (WHERE kind = 'unknown'), 0) AS DECIMAL(18,2)) AS unknown_total
    FROM s GROUP BY 1, 2
)
SELECT *, CASE WHEN total <> 0 THEN CAST(out_total AS DOUBLE) / CAST(total AS DOUBLE) END AS out_share FROM g
