-- uses: feed_headers
-- Every delivered record with its feed's header and its cells, which are null if the quoting is invalid.
SELECT
    *,
    CASE WHEN regexp_full_match(',' || record_text, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN list_transform(
        regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END
    ) END AS cells
FROM export_records LEFT JOIN feed_headers USING (feed)
