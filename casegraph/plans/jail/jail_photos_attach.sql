-- uses: clean_photo_list, photo_index_winners
SELECT
    record_id,
    CASE WHEN Image_ID IS NULL THEN 'blank_id' WHEN winner_index_id IS NULL THEN 'not_indexed'
         WHEN file_path IS NULL THEN 'no_file' ELSE 'ok' END AS status,
    '{' || winner_index_id || '}' AS subject_id,
    CASE status WHEN 'ok' THEN base64(file_bytes) WHEN 'no_file' THEN '' END AS mugshot
FROM clean_photo_list
LEFT JOIN photo_index_winners USING (Image_ID)
LEFT JOIN photo_files ON file_path = 'booking/' || ExtractFilePath
