-- Distinct non-empty filer ids with their summary page URL and destination file.
SELECT DISTINCT filerid,
       'https://summary.filings.example/cfo/summary.aspx?Filer=' || replace(url_encode(filerid), '%20', '+') AS url,
       'cfo/' || filerid || '.html' AS dest
FROM filer_rows WHERE filerid IS NOT NULL AND filerid <> ''
