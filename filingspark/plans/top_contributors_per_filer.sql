-- Ten largest givers per filer and year, by contributor name key.
WITH c AS (
    SELECT *, CASE WHEN contamt1 IS NULL AND contamt2 IS NULL AND contamt3 IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(contamt1 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt2 AS DECIMAL(18,2)), 0)
                   + coalesce(TRY_CAST(contamt3 AS DECIMAL(18,2)), 0) END AS row_total
    FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
),
g AS (
    SELECT filerid, year, upper(trim(regexp_replace(contributor, '\s+', ' ', 'g'))) AS contributor_key,
           CAST(sum(row_total) AS DECIMAL(18,2)) AS total, count(*) AS n_rows
    FROM c WHERE section IN ('IA', 'IB', 'IC', 'ID') AND contributor IS NOT NULL AND row_total IS NOT NULL
    GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY filerid, year ORDER BY total DESC, contributor_key) AS rank FROM g)
SELECT filerid, year, CAST(rank AS INTEGER) AS rank, contributor_key, total, n_rows FROM r WHERE rank <= 10
