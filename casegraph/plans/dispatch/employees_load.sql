-- uses: clean_dispatch_staff
SELECT
    cleaned(regexp_replace(employeeid, '^[xX]_', '')) AS employee_id,
    guid_of(officerid) AS officer_id,
    all_values(firstname) AS first_names,
    all_values(lastname) AS last_names,
    all_values(title) AS titles,
    all_values(ori) AS oris,
    bool_or(lower(employeeid[:2]) <> 'x_') AS active,
    count(*) AS logins
FROM clean_dispatch_staff
WHERE employee_id IS NOT NULL AND officer_id IS NOT NULL
GROUP BY 1, 2
