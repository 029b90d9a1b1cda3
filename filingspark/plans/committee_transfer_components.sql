-- Filers linked by contributions whose contributor is another filer's name, grouped into
-- connected sets by recursive reachability.
WITH RECURSIVE directory AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY filerid
            ORDER BY TRY_CAST(year AS INTEGER) DESC, TRY_CAST(period AS INTEGER) DESC,
                     source_file DESC, line_no DESC) AS rn
        FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))) d
    WHERE rn = 1 AND filername IS NOT NULL
),
gifts AS (
    SELECT DISTINCT filerid, upper(trim(regexp_replace(contributor, '\s+', ' ', 'g'))) AS k FROM contribution_rows
    WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND section IN ('IA', 'IC') AND contributor IS NOT NULL
),
edges AS (
    SELECT DISTINCT g.filerid AS a, d.filerid AS b
    FROM gifts g JOIN directory d ON upper(trim(regexp_replace(d.filername, '\s+', ' ', 'g'))) = g.k WHERE d.filerid <> g.filerid
),
both_ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(v, r) AS (
    SELECT DISTINCT a, a FROM both_ways
    UNION
    SELECT w.b, reach.r FROM reach JOIN both_ways w ON w.a = reach.v
),
components AS (SELECT v AS filerid, min(r) AS component FROM reach GROUP BY v)
SELECT filerid, component, count(*) OVER (PARTITION BY component) AS size FROM components
