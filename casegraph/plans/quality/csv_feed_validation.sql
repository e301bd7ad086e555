-- uses: split_records
SELECT
    feed,
    file_name,
    coalesce(bool_and(record_text = header_line) FILTER (line_no = 1), false) AS header_ok,
    count(verdict) AS records,
    count(*) FILTER (verdict = 'blank') AS blank,
    count(*) FILTER (verdict = 'header') AS repeated_headers,
    count(*) FILTER (verdict = 'quoting') AS bad_quoting,
    count(*) FILTER (verdict = 'width') AS wrong_width,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM (
    SELECT *, CASE WHEN line_no <= 1 THEN NULL WHEN trimmed(record_text) = '' THEN 'blank'
                   WHEN record_text = header_line THEN 'header' WHEN cells IS NULL THEN 'quoting'
                   WHEN len(cells) = len(names) THEN 'accepted' ELSE 'width' END AS verdict
    FROM split_records
)
GROUP BY feed, file_name
