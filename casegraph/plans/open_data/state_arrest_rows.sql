-- uses: clean_state_arrests
-- The result of state_arrests_load without its surrogate guid.
SELECT * EXCLUDE (file_name) REPLACE (try_cast(integer_text("year") AS SMALLINT) AS "year") FROM clean_state_arrests
