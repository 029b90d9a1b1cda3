-- One row per filled amount slot of each accepted contribution row.
WITH a AS (SELECT * FROM contribution_rows WHERE filerid IS NOT NULL AND filerid <> '' AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$')))
SELECT year, period, filerid, section, source_file, line_no, 1 AS slot,
       CAST(contamt1 AS DECIMAL(18,2)) AS amount, contdate1 AS date_text,
       CASE WHEN regexp_matches(contdate1, '^[0-9]{8}$') THEN CAST(try_strptime(contdate1, '%Y%m%d') AS DATE)
            WHEN regexp_matches(contdate1, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(contdate1, '%m/%d/%Y') AS DATE)
            WHEN regexp_matches(contdate1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(contdate1, '%Y-%m-%d') AS DATE)
       END AS date
FROM a WHERE contamt1 IS NOT NULL
UNION ALL
SELECT year, period, filerid, section, source_file, line_no, 2 AS slot,
       CAST(contamt2 AS DECIMAL(18,2)) AS amount, contdate2 AS date_text,
       CASE WHEN regexp_matches(contdate2, '^[0-9]{8}$') THEN CAST(try_strptime(contdate2, '%Y%m%d') AS DATE)
            WHEN regexp_matches(contdate2, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(contdate2, '%m/%d/%Y') AS DATE)
            WHEN regexp_matches(contdate2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(contdate2, '%Y-%m-%d') AS DATE)
       END AS date
FROM a WHERE contamt2 IS NOT NULL
UNION ALL
SELECT year, period, filerid, section, source_file, line_no, 3 AS slot,
       CAST(contamt3 AS DECIMAL(18,2)) AS amount, contdate3 AS date_text,
       CASE WHEN regexp_matches(contdate3, '^[0-9]{8}$') THEN CAST(try_strptime(contdate3, '%Y%m%d') AS DATE)
            WHEN regexp_matches(contdate3, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(contdate3, '%m/%d/%Y') AS DATE)
            WHEN regexp_matches(contdate3, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(contdate3, '%Y-%m-%d') AS DATE)
       END AS date
FROM a WHERE contamt3 IS NOT NULL
