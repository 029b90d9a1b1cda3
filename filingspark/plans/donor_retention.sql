-- New, returning and lapsed contributors per filer and year.
WITH c AS (
  SELECT filerid, year, upper(trim(regexp_replace(contributor, '\s+', ' ', 'g'))) AS giver,
         coalesce(TRY_CAST(contamt1 AS DECIMAL(18,2)), 0) + coalesce(TRY_CAST(contamt2 AS DECIMAL(18,2)), 0)
         + coalesce(TRY_CAST(contamt3 AS DECIMAL(18,2)), 0) AS total
  FROM contribution_rows
  WHERE filerid <> '' AND section IN ('IA', 'IB', 'IC', 'ID') AND contributor IS NOT NULL AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
), g AS (
  SELECT filerid, year, giver, sum(total) AS total FROM c WHERE total > 0 GROUP BY ALL
), marked AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM g e WHERE e.filerid = g.filerid AND e.giver = g.giver AND CAST(e.year AS INT) < CAST(g.year AS INT)) AS is_new FROM g
), years AS (
  SELECT filerid, year, lag(year) OVER (PARTITION BY filerid ORDER BY CAST(year AS INT)) AS before FROM (SELECT DISTINCT filerid, year FROM g)
)
SELECT m.filerid, m.year, count(*) AS n_contributors, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_returning,
       (SELECT count(*) FROM g p JOIN years y ON y.filerid = p.filerid AND y.before = p.year
        WHERE y.filerid = m.filerid AND y.year = m.year
          AND NOT EXISTS (SELECT 1 FROM g n WHERE n.filerid = p.filerid AND n.giver = p.giver AND n.year = y.year)) AS n_lapsed,
       CAST(sum(total) AS DECIMAL(18,2)) AS total, CAST(coalesce(sum(total) FILTER (is_new), 0) AS DECIMAL(18,2)) AS new_total
FROM marked m GROUP BY m.filerid, m.year
