-- Each sw match's officials by role.
SELECT * EXCLUDE (record_no) FROM sw_record_officials
