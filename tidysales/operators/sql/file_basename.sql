-- File name of every landed file: the text after the last '/'.
SELECT path, string_split(path, '/')[-1] AS file_name FROM workbook_files
