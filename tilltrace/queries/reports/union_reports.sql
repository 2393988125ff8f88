SELECT * EXCLUDE (ago_start) FROM wide_rows
