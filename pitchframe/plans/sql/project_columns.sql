-- The fm schedule under the columns of the wide sw table.
SELECT * FROM sw_matches WHERE false
UNION ALL BY NAME
SELECT * REPLACE (matchDate::DATE AS matchDate) FROM fm_schedule
