-- uses: clean_police_arrests
WITH exported AS (
    SELECT agency, arrest_number, export_date,
           list_distinct(flatten(list(['o' || offense, 's' || statute, 't' || arresttype]))) AS held
    FROM clean_police_arrests WHERE agency IS NOT NULL AND arrest_number IS NOT NULL GROUP BY 1, 2, 3
), compared AS (
    SELECT *, list(held) OVER (
        PARTITION BY agency, arrest_number ORDER BY export_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM exported
)
SELECT
    agency,
    export_date,
    count(*) FILTER (earlier IS NULL) AS inserted,
    count(*) FILTER (NOT list_has_all(flatten(earlier), held)) AS updated,
    count(*) FILTER (list_has_all(flatten(earlier), held)) AS unchanged,
    (
        SELECT count(DISTINCT arrest_number) FROM exported AS e
        WHERE e.agency = c.agency AND e.export_date <= c.export_date
    ) AS stored
FROM compared AS c GROUP BY agency, export_date
