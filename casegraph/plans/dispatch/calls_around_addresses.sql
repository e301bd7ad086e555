-- uses: located_calls
SELECT point_id, count(dis_id) AS calls, last(dis_id ORDER BY cfs_datetime NULLS FIRST, dis_id) AS latest_call
FROM address_points AS p
LEFT JOIN located_calls AS c
    ON c.latitude BETWEEN p.latitude - 5e-3 AND p.latitude + 5e-3
    AND c.longitude BETWEEN p.longitude - 5e-3 AND p.longitude + 5e-3
WHERE abs(p.longitude) <= 180 AND abs(p.latitude) <= 90
GROUP BY point_id
