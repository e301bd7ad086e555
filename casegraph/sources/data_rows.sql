-- uses: split_records
SELECT * FROM split_records WHERE line_no > 1 AND len(cells) = len(names)
