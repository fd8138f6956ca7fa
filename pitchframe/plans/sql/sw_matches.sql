-- The wide sw match table.
SELECT * EXCLUDE (origin, varFlag, reviews) FROM sw_wide_records
