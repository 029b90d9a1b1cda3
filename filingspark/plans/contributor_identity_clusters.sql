-- Contributor (name, ZIP) nodes linked through shared employers, grouped by recursive reachability.
WITH RECURSIVE rows AS (
    SELECT upper(trim(regexp_replace(contributor, '\s+', ' ', 'g'))) AS name_key,
           coalesce(substr(regexp_replace(zipcode, '^\s+|\s+$', '', 'g'), 1, 5), '') AS zip5,
           CASE WHEN ename IS NOT NULL THEN upper(trim(regexp_replace(ename, '\s+', ' ', 'g'))) END AS employer
    FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND contributor IS NOT NULL
),
nodes AS (SELECT name_key, zip5, name_key || '|' || zip5 AS id, count(*) AS n_rows FROM rows GROUP BY 1, 2),
links AS (
    SELECT DISTINCT x.name_key || '|' || x.zip5 AS a, y.name_key || '|' || y.zip5 AS b
    FROM (SELECT DISTINCT name_key, zip5, employer FROM rows WHERE employer IS NOT NULL) x
    JOIN (SELECT DISTINCT name_key, zip5, employer FROM rows WHERE employer IS NOT NULL) y
      ON x.name_key = y.name_key AND x.employer = y.employer AND x.zip5 <> y.zip5
),
reach(v, r) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT l.b, reach.r FROM reach JOIN links l ON l.a = reach.v
)
SELECT n.name_key, n.zip5, min(reach.r) AS cluster, any_value(n.n_rows) AS n_rows
FROM nodes n JOIN reach ON reach.v = n.id
GROUP BY n.name_key, n.zip5
