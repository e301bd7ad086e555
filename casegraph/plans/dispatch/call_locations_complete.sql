-- uses: newest_calls
WITH cells AS (
    SELECT dis_id, decimal_of(latitude) AS lat, decimal_of(longitude) AS lon,
           upper(squeezed(cleaned(laddress))) AS line, upper(squeezed(cleaned(lcity))) AS city
    FROM newest_calls
), calls AS (
    SELECT dis_id, city, list_sort(regexp_split_to_array(line, ' ?/ ?')) AS streets,
           CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND lat != 0 AND lon != 0 THEN [lat, lon] END AS reported,
           cleaned(regexp_extract(line, '^(\d[^ /]*) ([^/]+)$', 1)) AS number,
           cleaned(regexp_extract(line, '^(\d[^ /]*) ([^/]+)$', 2)) AS street,
           try_cast(regexp_extract(number, '^\d{1,9}$') AS INTEGER) AS house
    FROM cells
), usual AS (
    SELECT DISTINCT ON (city, streets) city, streets, reported AS usual
    FROM (SELECT city, streets, reported, count(*) AS votes FROM calls WHERE reported IS NOT NULL GROUP BY ALL)
    ORDER BY votes DESC, reported DESC
), points AS (
    SELECT upper(squeezed(street)) AS street, upper(squeezed(city)) AS city, upper(squeezed(house_number)) AS number,
           point_id, [latitude, longitude] AS spot,
           CASE WHEN isfinite(latitude) AND isfinite(longitude)
                THEN try_cast(regexp_extract(trimmed(house_number), '^\d{1,9}$') AS INTEGER) END AS house
    FROM address_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), compared AS (
    SELECT dis_id, arg_min(p.spot, p.point_id) FILTER (p.number = c.number) AS listed,
           first(p ORDER BY p.house DESC, p.point_id) FILTER (p.house <= c.house) AS low,
           first(p ORDER BY p.house, p.point_id) FILTER (p.house >= c.house) AS high
    FROM calls AS c JOIN points AS p ON p.street = c.street AND p.city = c.city
    GROUP BY ALL
), chosen AS (
    SELECT dis_id, (house - low.house) / nullif(high.house - low.house, 0) AS share,
           CASE WHEN share IS NOT NULL THEN [low.spot[1] + share * (high.spot[1] - low.spot[1]),
                                             low.spot[2] + share * (high.spot[2] - low.spot[2])] END AS between_them,
           coalesce(reported, listed, usual.usual, between_them, low.spot, high.spot) AS found,
           CASE WHEN reported IS NOT NULL THEN 'reported' WHEN listed IS NOT NULL THEN 'listed'
                WHEN usual.usual IS NOT NULL THEN 'other_calls' WHEN share IS NOT NULL THEN 'interpolated'
                WHEN found IS NOT NULL THEN 'nearest' ELSE 'none' END AS method
    FROM calls LEFT JOIN compared USING (dis_id) LEFT JOIN usual USING (city, streets)
)
SELECT dis_id, method, found[1] AS latitude, found[2] AS longitude FROM chosen
