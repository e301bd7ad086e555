-- uses: clean_dispatch_calls
SELECT
    *,
    CASE WHEN laddress NOT LIKE '%/%' THEN replace(upper(laddress), ',', ', ') END AS street,
    CASE WHEN laddress LIKE '%/%' THEN replace(laddress, '/', ' & ') END AS intersection,
    lcity AS city,
    CASE WHEN concat(laddress, laddress_apt, lcity, lstate, lzip) <> ''
         THEN replace(concat(street, laddress_apt, ',', city, ',', lstate, lzip, intersection), ' ', '')
             END AS address_id
FROM clean_dispatch_calls
