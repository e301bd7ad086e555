-- uses: clean_jail_charges
-- then: member_facts
WITH r AS (FROM clean_jail_charges)
SELECT 'bookings' AS set_name, [jail_id] AS ends, how_rel, arresting_agency AS arrest_agency,
       padded_month_name_date(exp_release_date) AS est_rel_date
FROM r
UNION ALL BY NAME
SELECT 'charges' AS set_name, [charge_id] AS ends, charge, court, ncic, bond, bond_met, notes,
       padded_month_name_date(start_date) AS start_date, padded_month_name_date(release_date) AS release_date
FROM r
UNION ALL BY NAME
SELECT 'offenses' AS set_name, [charge_id] AS ends, padded_month_name_date(off_date) AS off_date, state_statute,
       local_statute, severity, reasonheld, warr_no
FROM r
UNION ALL BY NAME
SELECT 'sentences' AS set_name, [charge_id] AS ends, sentencedays, tsrvddays, gtdays, concurrent, probation,
       padded_month_name_date(entrydate) AS entrydate
FROM r
UNION ALL BY NAME SELECT 'appears_in' AS set_name, [charge_id, jail_id] AS ends FROM r
UNION ALL BY NAME SELECT unnest(['results_in', 'leads_to']) AS set_name, [charge_id, charge_id] AS ends FROM r
