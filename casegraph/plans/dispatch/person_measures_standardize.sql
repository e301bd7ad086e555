SELECT
    person_row_id,
    CASE WHEN regexp_matches(trimmed(height), '^\d{3}')
        THEN whole(trimmed(height)[1]) * 12 + whole(trimmed(height)[2:3])
         WHEN regexp_full_match(trimmed(height), '\d\d?') THEN whole(trimmed(height)) END AS height_in,
    truncated(weight) AS weight,
    truncated(age) AS age,
    year_in(vehyear) AS vehicle_year,
    phone_of(trimmed(ophone)) AS phone,
    phone_of(trimmed(p.cellphone)) AS cellphone,
    p.cellphone IS NOT NULL AS has_cellphone
FROM dispatch_persons AS p
QUALIFY row_number() OVER (PARTITION BY person_row_id ORDER BY upsize_ts DESC) = 1
