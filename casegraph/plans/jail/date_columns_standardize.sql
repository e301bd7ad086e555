-- uses: clean_jail_bookings, clean_jail_charges
WITH wide AS (
    SELECT 'jail_bookings' AS source, row_id, dob, arrest_date, date_in, date_out, est_rel_date FROM clean_jail_bookings
    UNION ALL BY NAME
    SELECT 'jail_charges' AS source, row_id, exp_release_date, start_date, release_date, off_date, entrydate
    FROM clean_jail_charges
), cells AS (
    SELECT *, coalesce(us_date(written), month_name_date(written)) AS parsed
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (source, row_id)) INTO NAME column_name VALUE written)
)
SELECT
    source, row_id, column_name,
    CASE WHEN written = '0.00' OR contains(written, '#') THEN 'placeholder' WHEN parsed IS NULL THEN 'rejected'
         ELSE 'ok' END AS status,
    parsed,
    upper(dayname(parsed)) AS weekday
FROM cells
