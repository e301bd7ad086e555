-- uses: newest_calls
FROM (
    SELECT dis_id, decimal_of(longitude) AS longitude, decimal_of(latitude) AS latitude, type_id, cfs_datetime
    FROM newest_calls
)
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
