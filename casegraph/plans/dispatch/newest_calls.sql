SELECT * FROM dispatch_calls QUALIFY row_number() OVER (PARTITION BY dis_id ORDER BY upsize_ts DESC) = 1
