SELECT
    file_path,
    trimmed(list_filter(string_split(file_path[10:], '.'), lambda part: trimmed(part) <> '')[1]) AS xref,
    base64(file_bytes) AS mugshot
FROM photo_files
WHERE file_path LIKE 'mugshots/%' AND file_path NOT LIKE '%/%/%' AND file_path[-4:] IN ('.jpg', '.png', '.gif')
