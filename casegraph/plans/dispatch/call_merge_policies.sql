-- uses: clean_dispatch_calls, clean_dispatch_units
WITH offered AS (
    SELECT dis_id, [0, upsize_ts, 0] AS place, type_id, case_number, clearedby AS disposition FROM clean_dispatch_calls
    UNION SELECT dis_id, [1, upsize_ts, dispatch_type_id], type_id, case_num, disposition FROM clean_dispatch_units
)
SELECT
    dis_id,
    all_values(disposition) AS dispositions,
    last(type_id ORDER BY place) FILTER (type_id IS NOT NULL) AS latest_type,
    first(case_number ORDER BY place) FILTER (case_number IS NOT NULL) AS first_case_number,
    count(*) AS records,
    min(place[1]) = 1 AS is_stub
FROM offered WHERE dis_id IS NOT NULL GROUP BY dis_id
