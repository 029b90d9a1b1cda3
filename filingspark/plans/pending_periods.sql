-- With nothing built yet, every distinct known (filing_type, year, period).
SELECT DISTINCT
       lower(regexp_replace(split_part(string_split(path, '/')[-1], '.', 1), '[0-9]', '', 'g')) AS filing_type,
       split_part(path, '/', 1) AS year, split_part(path, '/', 2) AS period
FROM stored_files
WHERE lower(regexp_replace(split_part(string_split(path, '/')[-1], '.', 1), '[0-9]', '', 'g'))
      IN ('filer', 'contrib', 'receipt', 'expense', 'debt')
