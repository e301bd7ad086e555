-- The rules for single cells, stated for DuckDB. A cell that does not fit gives null.
CREATE MACRO trimmed(cell) AS regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g');
CREATE MACRO cleaned(cell) AS nullif(trimmed(cell), '');
CREATE MACRO squeezed(cell) AS regexp_replace(trimmed(cell), ' +', ' ', 'g');
CREATE MACRO words_of(cell) AS regexp_extract_all(trimmed(cell), '[^ ]+');

CREATE MACRO integer_text(cell) AS nullif(regexp_extract(cell, '^[+-]?\d+$'), '');
CREATE MACRO whole(cell) AS try_cast(integer_text(cell) AS INTEGER);
CREATE MACRO finite(cell) AS CASE WHEN isfinite(cell) THEN cell END;
CREATE MACRO decimal_of(cell) AS
    finite(try_cast(regexp_extract(trimmed(cell), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE));
CREATE MACRO truncated(cell) AS try_cast(trunc(decimal_of(cell)) AS INTEGER);
CREATE MACRO year_in(cell) AS truncated(string_split(cell, '/')[-1]);

CREATE MACRO real_day(cell) AS CASE WHEN year(cell) >= 1 THEN cell::DATE END;
CREATE MACRO from_1930(cell) AS (cell - to_years(CASE WHEN year(cell) >= 2030 THEN 100 ELSE 0 END))::DATE;
CREATE MACRO iso_date(cell) AS real_day(try_strptime(regexp_extract(cell, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d'));
CREATE MACRO us_date(cell) AS real_day(try_strptime(regexp_extract(cell, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y'));
CREATE MACRO year_first_date(cell) AS real_day(try_strptime(regexp_extract(cell, '^\d{4}/\d\d?/\d\d?$'), '%Y/%m/%d'));
CREATE MACRO compact_date(cell) AS real_day(try_strptime(regexp_extract(cell, '^\d{8}$'), '%Y%m%d'));
CREATE MACRO short_us_date(cell) AS from_1930(try_strptime(regexp_extract(cell, '^\d\d?/\d\d?/\d\d$'), '%m/%d/%y'));
CREATE MACRO month_name_date(cell) AS
    from_1930(try_strptime(regexp_extract(cell, '^\d\d?-[A-Za-z]{3}-\d\d$'), '%d-%b-%y'));
CREATE MACRO padded_month_name_date(cell) AS month_name_date(regexp_extract(cell, '^\d\d-.*$'));
CREATE MACRO leading_date(cell) AS iso_date(regexp_extract(cell, '^(.{10}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d', 1));
CREATE MACRO clock_time(cell) AS try_cast(regexp_extract(cell, '^([01]?\d|2[0-3]):[0-5]\d$') || ':00' AS TIME);
CREATE MACRO short_us_moment(cell) AS
    short_us_date(regexp_extract(cell, '^(\S+) \S+$', 1)) + clock_time(split_part(cell, ' ', 2));
-- A wall-clock time in New York as one in UTC. Of a repeated time, the one in summer time comes first.
CREATE MACRO from_new_york(cell) AS
    CASE WHEN timezone('America/New_York', timezone('UTC', cell + INTERVAL 4 HOUR)) = cell THEN cell + INTERVAL 4 HOUR
         ELSE timezone('UTC', timezone('America/New_York', cell)) END;

CREATE MACRO guid_of(cell) AS
    nullif(lower(regexp_extract(cell, '^[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}$')), '');
CREATE MACRO phone_of(cell) AS nullif(translate(cell, '()- ', ''), '');
CREATE MACRO flag_of(cell) AS
    CASE WHEN lower(cell) IN ('1', 'true', 'yes') THEN true WHEN lower(cell) IN ('0', 'false', 'no') THEN false END;
-- The words that mark a name as an organisation's.
CREATE MACRO names_organisation(cell) AS
    regexp_matches(
        cell,
        '(?i)(^|[^\pL\p{Nd}_])('
        || 'UNIVERSITY|EMS|ENGINE|FIRE|RESCUE|JCAS|AMB|JCSO|UNITS|UI|DPS|HONDA|LP|REHABILITATION|INC|IOWA|ADT|VERIZON|'
        || 'SPRINT|SANDWICHES|AT&T|BLDG|CENTER|CELLULAR|INTERNATIONAL|SCIENCES'
        || ')($|[^\pL\p{Nd}_])'
    );

CREATE MACRO all_values(cell) AS list_sort(list_distinct(coalesce(list(cell), [])));
CREATE MACRO last_filled(cell) AS arg_max(cell, CASE WHEN cell IS NOT NULL THEN record_id END);
