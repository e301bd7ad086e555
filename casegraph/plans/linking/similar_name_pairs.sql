-- Every pair that link_names_approx may return.
WITH written AS (
    SELECT true AS is_party, upper(cleaned(oname)) AS name FROM dispatch_persons
    UNION SELECT false, upper(cleaned(jname)) FROM jail_bookings
), padded AS (SELECT *, '_' || unnest(regexp_extract_all(name, '\pL+')) || '_' AS word FROM written),
pieces AS (SELECT DISTINCT is_party, name, unnest([word[i:i + 2] FOR i IN range(1, length(word) - 1)]) AS gram
    FROM padded),
grams AS (SELECT *, count(*) OVER (PARTITION BY is_party, name) AS size FROM pieces)
SELECT p.name AS dispatch_name, j.name AS jail_name, count(*) / (p.size + j.size - count(*)) AS similarity
FROM grams AS p JOIN grams AS j USING (gram)
WHERE p.is_party AND NOT j.is_party
GROUP BY p.name, j.name, p.size, j.size
HAVING similarity >= 0.7
