-- Money in and out per filer and day, with the running total.
WITH gifts AS (
  SELECT * FROM contribution_rows WHERE filerid <> '' AND section IN ('IA', 'IB', 'IC', 'ID') AND (contamt1 IS NULL OR regexp_matches(contamt1, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt2 IS NULL OR regexp_matches(contamt2, '^-?[0-9]+(\.[0-9]{1,2})?$')) AND (contamt3 IS NULL OR regexp_matches(contamt3, '^-?[0-9]+(\.[0-9]{1,2})?$'))
), entries AS (
  SELECT filerid, CASE WHEN regexp_matches(contdate1, '^[0-9]{8}$') THEN CAST(try_strptime(contdate1, '%Y%m%d') AS DATE)
       WHEN regexp_matches(contdate1, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(contdate1, '%m/%d/%Y') AS DATE)
       WHEN regexp_matches(contdate1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(contdate1, '%Y-%m-%d') AS DATE) END AS date, CAST(contamt1 AS DECIMAL(18,2)) AS income, 0 AS spent FROM gifts WHERE contamt1 IS NOT NULL
  UNION ALL SELECT filerid, CASE WHEN regexp_matches(contdate2, '^[0-9]{8}$') THEN CAST(try_strptime(contdate2, '%Y%m%d') AS DATE)
       WHEN regexp_matches(contdate2, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(contdate2, '%m/%d/%Y') AS DATE)
       WHEN regexp_matches(contdate2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(contdate2, '%Y-%m-%d') AS DATE) END AS date, CAST(contamt2 AS DECIMAL(18,2)) AS income, 0 AS spent FROM gifts WHERE contamt2 IS NOT NULL
  UNION ALL SELECT filerid, CASE WHEN regexp_matches(contdate3, '^[0-9]{8}$') THEN CAST(try_strptime(contdate3, '%Y%m%d') AS DATE)
       WHEN regexp_matches(contdate3, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(contdate3, '%m/%d/%Y') AS DATE)
       WHEN regexp_matches(contdate3, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(contdate3, '%Y-%m-%d') AS DATE) END AS date, CAST(contamt3 AS DECIMAL(18,2)) AS income, 0 AS spent FROM gifts WHERE contamt3 IS NOT NULL
  UNION ALL SELECT filerid, CASE WHEN regexp_matches(recdate, '^[0-9]{8}$') THEN CAST(try_strptime(recdate, '%Y%m%d') AS DATE)
       WHEN regexp_matches(recdate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(recdate, '%m/%d/%Y') AS DATE)
       WHEN regexp_matches(recdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(recdate, '%Y-%m-%d') AS DATE) END, CAST(recamt AS DECIMAL(18,2)), 0 FROM receipt_rows WHERE filerid <> '' AND regexp_matches(recamt, '^-?[0-9]+(\.[0-9]{1,2})?$')
  UNION ALL SELECT filerid, CASE WHEN regexp_matches(expdate, '^[0-9]{8}$') THEN CAST(try_strptime(expdate, '%Y%m%d') AS DATE)
       WHEN regexp_matches(expdate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(expdate, '%m/%d/%Y') AS DATE)
       WHEN regexp_matches(expdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(expdate, '%Y-%m-%d') AS DATE) END, 0, CAST(expamt AS DECIMAL(18,2)) FROM expense_rows WHERE filerid <> '' AND regexp_matches(expamt, '^-?[0-9]+(\.[0-9]{1,2})?$')
), days AS (
  SELECT filerid, date, sum(income) AS money_in, sum(spent) AS money_out, count(*) AS n_entries FROM entries GROUP BY ALL
)
SELECT d.filerid, d.date, CAST(money_in AS DECIMAL(18,2)) AS money_in, CAST(money_out AS DECIMAL(18,2)) AS money_out, n_entries,
       CAST((SELECT sum(e.money_in - e.money_out) FROM days e WHERE e.filerid = d.filerid AND e.date <= d.date) AS DECIMAL(18,2)) AS net_to_date
FROM days d
