-- uses: clean_intake, race_codes
-- then: member_facts
WITH r AS (
    SELECT *, CASE WHEN concat(addr, city, state, zip) <> ''
           THEN coalesce(addr, 'null') || ' ' || coalesce(city, 'null')
              || ', ' || coalesce(state, 'null') || ' ' || coalesce(zip, 'null') END AS address_id
    FROM clean_intake LEFT JOIN race_codes ON feed = 'intake' AND code = race
)
SELECT 'suspects' AS set_name, [insno_a] AS ends, f_name, m_name, l_name, ssno, eyes, hair,
       short_us_date(dt_ob) AS dt_ob,
       'M' AS sex, term AS race, CASE WHEN r.race = 'HSP' THEN 'hispanic' END AS ethnicity
FROM r
UNION ALL BY NAME SELECT 'addresses' AS set_name, [address_id] AS ends, addr, city, state, zip FROM r
UNION ALL BY NAME
SELECT 'bookings' AS set_name, [dockno] AS ends, bail, maj_off, rel_type, short_us_date(dt_asg) AS dt_asg,
       short_us_date(dt_rel) AS dt_rel
FROM r
UNION ALL BY NAME SELECT 'booked_in' AS set_name, [insno_a, dockno] AS ends FROM r
UNION ALL BY NAME SELECT 'lives_at' AS set_name, [insno_a, address_id] AS ends FROM r
