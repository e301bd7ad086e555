-- uses: clean_arrest_log
SELECT
    Charge AS charge,
    nullif(regexp_extract(Charge, '^[^\r\n]+ - ([^\r\n]+) ([^\r\n]+)$', 1), '') AS statute,
    nullif(regexp_extract(Charge, '^[^\r\n]+ - ([^\r\n]+) ([^\r\n]+)$', 2), '') AS qualifier,
    count(*) AS mentions
FROM clean_arrest_log WHERE Charge IS NOT NULL GROUP BY Charge
