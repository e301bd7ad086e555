-- uses: addressed_calls, addressed_persons
SELECT
    address_id,
    all_values(street) AS streets,
    all_values(intersection) AS intersections,
    all_values(city) AS cities,
    count(*) AS mentions
FROM (FROM addressed_calls UNION ALL BY NAME FROM addressed_persons)
WHERE address_id IS NOT NULL
GROUP BY address_id
