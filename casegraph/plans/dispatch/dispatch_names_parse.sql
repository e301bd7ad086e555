-- uses: dispatch_name_parts
SELECT * EXCLUDE (in_calls) FROM dispatch_name_parts WHERE in_calls
