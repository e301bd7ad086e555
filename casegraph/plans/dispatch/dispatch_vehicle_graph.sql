-- uses: clean_dispatch_persons
-- then: member_facts
WITH r AS (
    SELECT *, coalesce(make, 'null') || coalesce(model, 'null') || coalesce(lic, 'null') || coalesce(lis, 'null') AS id
    FROM clean_dispatch_persons WHERE concat(make, model, lic, lis) <> ''
)
SELECT 'vehicles' AS set_name, [id] AS ends, make, model, lic, lis, vin, color,
       lower(transfervehicle) = 'true' AS transfervehicle, year_in(vehyear) AS vehyear, year_in(liy) AS liy
FROM r
UNION ALL BY NAME SELECT 'calls' AS set_name, [dis_id::VARCHAR] AS ends FROM r
UNION ALL BY NAME SELECT 'involved_in' AS set_name, [id, dis_id::VARCHAR] AS ends FROM r
