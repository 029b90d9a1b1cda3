-- Contributions per year and employer name key.
WITH c AS (
    SELECT *, CASE WHEN contamt1 IS NULL AND contamt2 IS NULL AND contamt3 IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(contamt1 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt2 AS DECIMAL(18,2)), 0)
                   + coalesce(TRY_CAST(contamt3 AS DECIMAL(18,2)), 0) END AS row_total
    FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
)
SELECT year, upper(trim(regexp_replace(ename, '\s+', ' ', 'g'))) AS employer_key, CAST(sum(row_total) AS DECIMAL(18,2)) AS total,
       count(DISTINCT upper(trim(regexp_replace(contributor, '\s+', ' ', 'g')))) AS n_contributors, count(DISTINCT filerid) AS n_filers
FROM c WHERE ename IS NOT NULL AND row_total IS NOT NULL
GROUP BY 1, 2
