-- uses: newest_calls
FROM (
    SELECT dis_id, decimal_of(longitude) AS longitude, decimal_of(latitude) AS latitude, type_id,
           cfs_datetime::DATE AS call_date
    FROM newest_calls
)
WHERE longitude BETWEEN -118 AND -100 AND latitude BETWEEN 30 AND 45
