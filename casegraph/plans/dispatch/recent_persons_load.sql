-- uses: newest_calls
SELECT
    person_row_id, dis_id, trimmed(oname) AS oname, trimmed(oaddress) AS oaddress, trimmed(lic) AS lic,
    trimmed(person_type) AS person_type,
    coalesce(leading_date(trimmed(dob))::VARCHAR, trimmed(dob)) AS dob,
    flag_of(trimmed(juv)) AS juv,
    flag_of(trimmed(transfervehicle)) AS transfervehicle
FROM (FROM dispatch_persons QUALIFY row_number() OVER (PARTITION BY person_row_id ORDER BY upsize_ts DESC) = 1)
WHERE dis_id IN (SELECT dis_id FROM newest_calls WHERE cfs_datetime > TIMESTAMP '2017-10-03')
