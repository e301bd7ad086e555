-- uses: clean_dispatch_units
SELECT
    dispatch_type_id, dis_id, unit_name, type_priority, disposition, guid_of(officerid) AS officer_id,
    strftime(COLUMNS('^time'), '%Y-%m-%dT%H:%M:%S')
FROM (FROM clean_dispatch_units QUALIFY row_number() OVER (PARTITION BY dispatch_type_id ORDER BY upsize_ts DESC) = 1)
WHERE timercvd >= TIMESTAMP '2017-10-03' AND dis_id IS NOT NULL
