-- uses: clean_gangs, image_folder_to_csv
SELECT
    xref,
    all_values(Name_Sur) AS surnames,
    all_values(nullif(mugshot, '')) AS mugshots,
    CASE WHEN count(file_path) = 0 THEN 'untouched' WHEN count(record_id) = 0
        THEN 'inserted' ELSE 'updated' END AS outcome
FROM (FROM clean_gangs UNION ALL BY NAME FROM image_folder_to_csv)
WHERE xref IS NOT NULL GROUP BY xref
