-- uses: newest_calls
SELECT
    dis_id, cleaned(dis_no) AS dis_no, parentdis_id, cleaned(type_id) AS type_id, cleaned(priority) AS priority,
    cleaned(howreported) AS howreported, cleaned(clearedby) AS clearedby, cleaned(laddress) AS laddress,
    guid_of(trimmed(callforserviceid)) AS cfs_id,
    strftime(cfs_datetime, '%Y-%m-%dT%H:%M:%S') AS received,
    strftime(alertedtime, '%Y-%m-%dT%H:%M:%S') AS alerted,
    cfs_datetime::DATE AS dispatch_date,
    strftime(cfs_datetime, '%H:%M:%S') AS dispatch_time
FROM newest_calls
WHERE cfs_datetime >= TIMESTAMP '2017-10-03' AND cleaned(dis_no) IS NOT NULL
