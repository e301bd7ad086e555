-- uses: clean_photo_index
SELECT Image_ID, min(record_id) AS winner_record_id, arg_min(Index_ID, record_id) AS winner_index_id
FROM clean_photo_index WHERE Index_ID IS NOT NULL GROUP BY Image_ID
