-- uses: address_geocode
WITH asked AS (
    SELECT record_id, upper(squeezed(STREET)) AS street, upper(squeezed(CITY)) AS city,
           try_cast(regexp_extract(trimmed(NUMBER), '^\d{1,9}$') AS INTEGER) AS house
    FROM raw_addresses
), numbered AS (
    SELECT upper(squeezed(cleaned(street))) AS street, upper(squeezed(cleaned(city))) AS city, point_id, latitude,
           longitude, try_cast(regexp_extract(trimmed(house_number), '^\d{1,9}$') AS INTEGER) AS house
    FROM address_points WHERE isfinite(latitude) AND isfinite(longitude)
), anchors AS (
    SELECT DISTINCT ON (street, city, house) * FROM numbered ORDER BY point_id
), nearest AS (
    SELECT record_id, a.house, arg_max(p, p.house) FILTER (p.house <= a.house) AS low,
           arg_min(p, p.house) FILTER (p.house >= a.house) AS high
    FROM asked AS a LEFT JOIN anchors AS p ON p.street = a.street AND p.city = a.city
    GROUP BY ALL
), unlisted AS (
    SELECT *, coalesce(low, high) AS origin, (house - low.house) / nullif(high.house - low.house, 0) AS share
    FROM nearest WHERE record_id IN (SELECT record_id FROM address_geocode WHERE point_id IS NULL)
)
SELECT
    record_id,
    CASE WHEN share IS NOT NULL THEN 'interpolated' WHEN origin IS NOT NULL THEN 'nearest' ELSE 'none' END AS method,
    origin.latitude + coalesce(share * (high.latitude - low.latitude), 0) AS latitude,
    origin.longitude + coalesce(share * (high.longitude - low.longitude), 0) AS longitude,
    origin.point_id AS from_point,
    CASE WHEN share IS NOT NULL THEN high.point_id END AS to_point,
    least(house - low.house, high.house - house) AS gap
FROM unlisted
UNION ALL SELECT record_id, 'listed', latitude, longitude, point_id, NULL, 0 FROM address_geocode WHERE point_id IS NOT NULL
