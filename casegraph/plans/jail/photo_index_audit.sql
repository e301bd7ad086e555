-- uses: clean_photo_index, photo_index_winners
SELECT
    record_id,
    Image_ID AS image_id,
    Index_ID AS index_id,
    CASE WHEN Image_ID IS NULL THEN 'blank_image' WHEN Index_ID IS NULL THEN 'blank_index'
         WHEN Index_ID = winner_index_id THEN 'repeat' ELSE 'conflict' END AS problem,
    winner_record_id,
    winner_index_id
FROM clean_photo_index LEFT JOIN photo_index_winners USING (Image_ID)
WHERE winner_record_id IS NULL OR winner_record_id <> record_id
