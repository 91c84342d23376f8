-- The most recently modified delivery of each workbook name.
SELECT file_name, path, modificationTime, versions FROM (
  SELECT string_split(path, '/')[-1] AS file_name, path, modificationTime,
         row_number() OVER (PARTITION BY string_split(path, '/')[-1] ORDER BY modificationTime DESC, path DESC) AS rn,
         count(*) OVER (PARTITION BY string_split(path, '/')[-1]) AS versions
  FROM workbook_files
  WHERE lower(string_split(path, '/')[-1]) LIKE '%.xls' OR lower(string_split(path, '/')[-1]) LIKE '%.xlsx')
WHERE rn = 1
