-- Annual summary rows with the filer directory's attributes.
WITH latest AS (
    SELECT filer_id, html FROM (
        SELECT filer_id, html, row_number() OVER (PARTITION BY filer_id ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM summary_pages) p
    WHERE rn = 1
),
divs AS (
    SELECT filer_id,
           regexp_extract(html, '(?s)<div id="ctl00_ContentPlaceHolder1_divCFSummary">(.*?)</div>', 1) AS body,
           html LIKE '%<div id="ctl00_ContentPlaceHolder1_divCFSummary">%' AS has_summary
    FROM latest
),
table_lists AS (
    SELECT filer_id, has_summary, regexp_extract_all(body, '(?s)<table[^>]*>(.*?)</table>', 1) AS tbls FROM divs
),
tables AS (
    SELECT filer_id, unnest(generate_series(1, len(tbls))) AS ti, unnest(tbls) AS tbl
    FROM table_lists WHERE has_summary AND len(tbls) % 2 = 0 AND len(tbls) > 0
),
pairs AS (
    SELECT y.filer_id, (y.ti + 1) // 2 AS pair,
           regexp_replace(regexp_replace(coalesce(
               string_split_regex(coalesce(string_split_regex(y.tbl, '<tr[^>]*>')[2], ''), '<t[dh][^>]*>')[3], ''),
               '<[^>]+>', '', 'g'), '^\s+|\s+$', '', 'g') AS year,
           d.tbl AS data
    FROM tables y JOIN tables d ON d.filer_id = y.filer_id AND d.ti = y.ti + 1
    WHERE y.ti % 2 = 1
),
kept AS (
    SELECT * FROM (
        SELECT *, max(pair) OVER (PARTITION BY filer_id, year) AS last_pair FROM pairs WHERE year <> '') k
    WHERE pair = last_pair
),
data_rows AS (
    SELECT filer_id, year, unnest(generate_series(1, len(r))) AS ri, unnest(r) AS row_html
    FROM (SELECT filer_id, year, string_split_regex(data, '<tr[^>]*>')[2:] AS r FROM kept) x
),
cells_raw AS (
    SELECT filer_id, year, ri, unnest(generate_series(1, len(c))) AS ci,
           unnest(list_transform(c, lambda x: regexp_replace(x, '<[^>]+>', '', 'g'))) AS cell
    FROM (SELECT filer_id, year, ri, string_split_regex(row_html, '<t[dh][^>]*>')[2:] AS c
          FROM data_rows) x
),
headers AS (
    SELECT filer_id, year, ci, replace(lower(regexp_replace(cell, '^\s+|\s+$', '', 'g')), ' ', '_') AS metric
    FROM cells_raw WHERE ri = 2 AND ci > 1
),
labels AS (
    SELECT filer_id, year, ri, regexp_replace(cell, '^\s+|\s+$', '', 'g') AS label FROM cells_raw WHERE ri > 2 AND ci = 1
),
values AS (
    SELECT l.filer_id, l.year, l.label, h.metric, v.cell AS text
    FROM labels l JOIN headers h ON h.filer_id = l.filer_id AND h.year = l.year
    LEFT JOIN cells_raw v ON v.filer_id = l.filer_id AND v.year = l.year AND v.ri = l.ri AND v.ci = h.ci
),
typed AS (
    SELECT filer_id, year, label, metric,
           CASE WHEN regexp_replace(coalesce(text, ''), '[$,\s]', '', 'g') = '' THEN NULL
                WHEN regexp_full_match(regexp_replace(text, '[$,\s]', '', 'g'), '\(.*\)')
                THEN -TRY_CAST(regexp_extract(regexp_replace(text, '[$,\s]', '', 'g'), '^\((.*)\)$', 1) AS DECIMAL(18,2))
                ELSE TRY_CAST(regexp_replace(text, '[$,\s]', '', 'g') AS DECIMAL(18,2)) END AS value
    FROM values
),
cells AS (
    SELECT filer_id, year, label, metric, value FROM (
        SELECT *, count(value) OVER (PARTITION BY filer_id, year, metric) AS n FROM typed) t
    WHERE n > 0
),
regular AS (
    SELECT DISTINCT code FROM code_lists
    WHERE list_name = 'report_cycles' AND grp IN ('PRIMARY', 'ELECTION', 'ANNUAL')
),
year_labels AS (
    SELECT filer_id, year,
           min(label) FILTER (WHERE contains(label, 'Totals')) AS totals_label,
           coalesce(max(label) FILTER (WHERE label IN (SELECT code FROM regular)),
                    max(label) FILTER (WHERE length(label) = 1 AND NOT contains(label, 'Totals'))) AS most_recent_cycle
    FROM cells GROUP BY filer_id, year
),
rolled AS (
    SELECT c.filer_id, c.year, c.metric,
           coalesce(max(c.value) FILTER (WHERE c.label = l.totals_label),
                    max(c.value) FILTER (WHERE c.label = l.most_recent_cycle)) AS value,
           any_value(l.most_recent_cycle) AS most_recent_cycle
    FROM cells c JOIN year_labels l USING (filer_id, year)
    WHERE l.totals_label IS NOT NULL AND l.most_recent_cycle IS NOT NULL
    GROUP BY c.filer_id, c.year, c.metric
),
annual AS (
    SELECT filer_id, year,
           CAST(max(value) FILTER (WHERE metric = 'total_expenditures') AS DECIMAL(18,2)) AS total_expenditures,
           CAST(max(value) FILTER (WHERE metric = 'total_monetary_contributions_and_receipts') AS DECIMAL(18,2)) AS total_monetary_contributions_and_receipts,
           CAST(max(value) FILTER (WHERE metric = 'value_of_in-kind_contributions_received') AS DECIMAL(18,2)) AS value_of_inkind_contributions_received,
           CAST(max(value) FILTER (WHERE metric = 'amount_brought_forward_from_last_report') AS DECIMAL(18,2)) AS amount_brought_forward_from_last_report,
           CAST(max(value) FILTER (WHERE metric = 'ending_cash_balance') AS DECIMAL(18,2)) AS ending_cash_balance,
           CAST(max(value) FILTER (WHERE metric = 'total_funds_available') AS DECIMAL(18,2)) AS total_funds_available,
           CAST(max(value) FILTER (WHERE metric = 'unpaid_debts_and_obligations') AS DECIMAL(18,2)) AS unpaid_debts_and_obligations,
           any_value(most_recent_cycle) AS most_recent_cycle
    FROM rolled GROUP BY filer_id, year
),
directory AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY filerid
            ORDER BY TRY_CAST(year AS INTEGER) DESC, TRY_CAST(period AS INTEGER) DESC,
                     source_file DESC, line_no DESC) AS rn
        FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (beginning IS NULL OR regexp_matches(beginning, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (monetary IS NULL OR regexp_matches(monetary, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (inkind IS NULL OR regexp_matches(inkind, '^-?[0-9]+(\.[0-9]{1,2})?$'))) d
    WHERE rn = 1
),
enriched AS (
    SELECT p.filer_id, p.year, p.total_expenditures, p.total_monetary_contributions_and_receipts, p.value_of_inkind_contributions_received, p.amount_brought_forward_from_last_report, p.ending_cash_balance, p.total_funds_available, p.unpaid_debts_and_obligations, p.most_recent_cycle,
           d.filername, d.filertype, d.address1, d.address2, d.city, d.county, d.state, d.zipcode, d.office, d.party, d.district, d.phone
    FROM annual p LEFT JOIN directory d ON d.filerid = p.filer_id
)
SELECT * FROM enriched
