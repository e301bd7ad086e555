-- Each feed's race codes and their standard terms.
SELECT * FROM (VALUES
    ('intake', 'ASN', 'asian'), ('intake', 'BLA', 'black'), ('intake', 'CAU', 'white'), ('intake', 'IND', 'amindian'),
    ('intake', 'OTR', 'other'), ('intake', 'HSP', ''),
    ('town_arrests', 'A', 'asian'), ('town_arrests', 'B', 'black'), ('town_arrests', 'I', 'asian'),
    ('town_arrests', 'W', 'white'), ('town_arrests', 'P', 'pacisland'), ('town_arrests', 'U', ''),
    ('arrest_log', 'ASIAN', 'asian'), ('arrest_log', 'BLACK', 'black'), ('arrest_log', 'WHITE', 'white'),
    ('arrest_log', 'HISPANIC', ''), ('arrest_log', 'N.A.', '')
) AS listed (feed, code, term)
