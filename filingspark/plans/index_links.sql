-- Distinct (label, href) of anchors in td cells of class listText on index pages.
WITH anchors AS (
    SELECT unnest(regexp_extract_all(html, '<td class="listText"><a(?: href="([^"]*)")?>([^<]*)</a>', 1)) AS href,
           unnest(regexp_extract_all(html, '<td class="listText"><a(?: href="([^"]*)")?>([^<]*)</a>', 2)) AS text
    FROM portal_pages WHERE kind = 'index'
)
SELECT DISTINCT trim(text) AS label, coalesce(href, '') AS href
FROM anchors WHERE trim(text) <> '' AND trim(text) <> 'more...'
