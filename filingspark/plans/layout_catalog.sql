-- Field lines of each layout document: a dash line opens a table titled by the line above,
-- and the following lines up to a blank line are its fields.
WITH docs AS (
    SELECT path, string_split_regex(text, '\r?\n') AS lines FROM layout_docs
),
lines AS (
    SELECT path, unnest(generate_series(0, len(lines) - 1)) AS pos, unnest(lines) AS line FROM docs
),
body AS (
    SELECT path, pos, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM lines WHERE pos >= 2
),
segs AS (
    SELECT *, sum(CASE WHEN t = '' THEN 1 ELSE 0 END) OVER (PARTITION BY path ORDER BY pos
                                                           ROWS UNBOUNDED PRECEDING) AS seg,
           lag(t) OVER (PARTITION BY path ORDER BY pos) AS prev
    FROM body
),
openers AS (
    SELECT path, seg, min(pos) AS opener FROM segs WHERE regexp_full_match(t, '-+') GROUP BY path, seg
),
titled AS (
    SELECT s.*, o.opener, t.prev AS table_title
    FROM segs s JOIN openers o USING (path, seg)
    JOIN segs t ON t.path = s.path AND t.pos = o.opener
),
fields AS (
    SELECT *, row_number() OVER (PARTITION BY path, seg ORDER BY pos) AS ordinal,
           regexp_matches(t, '^[A-Z0-9]+\s+(VARCHAR|INT|MONEY)') AS ok
    FROM titled WHERE t <> '' AND pos > opener
)
SELECT split_part(path, '/', 1) AS year, split_part(path, '/', 2) AS period, table_title,
       CAST(ordinal AS INTEGER) AS ordinal,
       CASE WHEN ok THEN regexp_extract(t, '^([A-Z0-9]+)\s+(VARCHAR|INT|MONEY)', 1) ELSE t END AS "column",
       CASE WHEN ok THEN regexp_extract(t, '^([A-Z0-9]+)\s+(VARCHAR|INT|MONEY)', 2) END AS sql_type,
       CASE WHEN ok THEN CASE regexp_extract(t, '^([A-Z0-9]+)\s+(VARCHAR|INT|MONEY)', 2)
                             WHEN 'VARCHAR' THEN 'string' WHEN 'INT' THEN 'integer'
                             ELSE 'decimal(18,2)' END END AS storage_type
FROM fields
