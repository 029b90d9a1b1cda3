-- Contribution totals per year by the recipient's party and county.
WITH c AS (
    SELECT *, CASE WHEN contamt1 IS NULL AND contamt2 IS NULL AND contamt3 IS NULL THEN NULL
                ELSE coalesce(TRY_CAST(contamt1 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt2 AS DECIMAL(18,2)), 0)
                   + coalesce(TRY_CAST(contamt3 AS DECIMAL(18,2)), 0) END AS row_total
    FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
), d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY filerid
            ORDER BY TRY_CAST(year AS INTEGER) DESC, TRY_CAST(period AS INTEGER) DESC,
                     source_file DESC, line_no DESC) AS rn
        FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))) x
    WHERE rn = 1
),
parties AS (SELECT code, min(name) AS name FROM code_lists WHERE list_name = 'parties' GROUP BY code),
counties AS (SELECT code, min(name) AS name FROM code_lists WHERE list_name = 'counties' GROUP BY code),
j AS (
    SELECT c.year, c.filerid, c.row_total, d.party, d.county
    FROM c LEFT JOIN d USING (filerid)
    WHERE c.section IN ('IA', 'IB', 'IC', 'ID')
)
SELECT j.year, j.party, p.name AS party_name, j.county, k.name AS county_name,
       CAST(sum(row_total) AS DECIMAL(18,2)) AS total, count(DISTINCT filerid) AS n_filers
FROM j LEFT JOIN parties p ON p.code = j.party LEFT JOIN counties k ON k.code = j.county
GROUP BY j.year, j.party, p.name, j.county, k.name
