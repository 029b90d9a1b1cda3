-- Year, period, file and filing type of every stored file.
SELECT path, split_part(path, '/', 1) AS year, split_part(path, '/', 2) AS period,
       string_split(path, '/')[-1] AS file,
       lower(regexp_replace(split_part(string_split(path, '/')[-1], '.', 1), '[0-9]', '', 'g')) AS filing_type,
       lower(regexp_replace(split_part(string_split(path, '/')[-1], '.', 1), '[0-9]', '', 'g'))
           IN ('filer', 'contrib', 'receipt', 'expense', 'debt') AS known,
       size
FROM stored_files
