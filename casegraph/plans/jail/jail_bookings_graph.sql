-- uses: clean_jail_bookings, booking_officers
-- then: member_facts
WITH r AS (SELECT *, words_of(regexp_extract(jname, '^[^,]*,([^,]{2,})', 1)) AS forenames FROM clean_jail_bookings)
SELECT 'subjects' AS set_name, [mni_no] AS ends, us_date(dob) AS dob, alias_name, sex, race, oheight, oweight, oeyes,
       ohair, split_part(jname, ',', 1) AS surname, forenames[1] AS given, forenames[2] AS middle
FROM r
UNION ALL BY NAME
SELECT 'bookings' AS set_name, [jail_id] AS ends, jailrecordid, arrest_no, arrest_agency, reasoncode, how_rel,
       us_date(arrest_date) AS arrest_date, us_date(date_in) AS date_in, us_date(date_out) AS date_out,
       us_date(est_rel_date) AS est_rel_date
FROM r
UNION ALL BY NAME
SELECT 'records' AS set_name, [jailrecordid] AS ends, caution, held_at, released_to, balance, remarks FROM r
UNION ALL BY NAME
SELECT 'officers' AS set_name, [id] AS ends, role, badge, split_part(name, ',', 1) AS surname,
       words_of(regexp_extract(name, '^[^,]*,([^,]{2,})', 1))[1] AS given
FROM booking_officers
UNION ALL BY NAME SELECT 'interacted_with' AS set_name, [mni_no, id] AS ends FROM booking_officers
UNION ALL BY NAME SELECT 'booked_in' AS set_name, [mni_no, jail_id] AS ends FROM r
UNION ALL BY NAME SELECT 'details_of' AS set_name, [jailrecordid, jail_id] AS ends FROM r
