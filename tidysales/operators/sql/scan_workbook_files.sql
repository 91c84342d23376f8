-- Workbooks of the landing folder with name, extension, size, time and folder day.
SELECT path, fn AS file_name, lower(string_split(fn, '.')[-1]) AS extension, length, modificationTime,
       CAST(try_strptime(regexp_extract(path, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS folder_date
FROM (SELECT *, string_split(path, '/')[-1] AS fn FROM workbook_files)
WHERE lower(fn) LIKE '%.xls' OR lower(fn) LIKE '%.xlsx'
