-- Listed files of every labelled listing page, with year, period, name, size text and URL.
WITH anchors AS (
    SELECT unnest(regexp_extract_all(html, '<td class="listText"><a(?: href="([^"]*)")?>([^<]*)</a>', 1)) AS href,
           unnest(regexp_extract_all(html, '<td class="listText"><a(?: href="([^"]*)")?>([^<]*)</a>', 2)) AS text
    FROM portal_pages WHERE kind = 'index' AND status = 200
),
links AS (
    SELECT DISTINCT trim(text) AS label, coalesce(href, '') AS href
    FROM anchors WHERE trim(text) <> '' AND trim(text) <> 'more...'
),
labelled AS (
    SELECT split_part(label, '_', 1) AS year, split_part(label, '_', 2) AS period, href
    FROM links WHERE len(string_split(label, '_')) = 2
),
files AS (
    SELECT url AS page_url,
           unnest(regexp_extract_all(regexp_extract(html, '<div id="outerTable">(.*)</div>', 1),
                  '<span class="listSubtitle"><a(?: onclick="([^"]*)")?>([^<]*)</a>', 1)) AS onclick,
           unnest(regexp_extract_all(regexp_extract(html, '<div id="outerTable">(.*)</div>', 1),
                  '<span class="listSubtitle"><a(?: onclick="([^"]*)")?>([^<]*)</a>', 2)) AS text
    FROM portal_pages WHERE kind = 'listing' AND status = 200
),
parsed AS (
    SELECT page_url,
           string_split_regex(trim(text), '\s+')[1] AS filename,
           string_split_regex(trim(text), '\s+')[2] AS filesize,
           CASE WHEN onclick IS NOT NULL AND onclick <> ''
                THEN replace(regexp_extract(onclick, '\(([^()]*)', 1), '''', '') END AS url
    FROM files
)
SELECT l.year, l.period, p.filename, p.filesize, p.url, l.year || '/' || l.period || '/' || p.filename AS dest
FROM labelled l JOIN parsed p ON p.page_url = l.href
