-- uses: clean_dispatch_persons
SELECT
    *,
    CASE WHEN oaddress NOT LIKE '%/%' THEN replace(upper(oaddress), ',', ', ') END AS street,
    CASE WHEN oaddress LIKE '%/%' THEN replace(oaddress, '/', ' & ') END AS intersection,
    replace(upper(ocity), ',', ', ') AS city,
    CASE WHEN concat(oaddress, oaddress_apt, ocity, ostate, ozip) <> ''
         THEN replace(concat(street, oaddress_apt, ',', city, ',', ostate, ozip, intersection), ' ', '')
             END AS address_id
FROM clean_dispatch_persons
