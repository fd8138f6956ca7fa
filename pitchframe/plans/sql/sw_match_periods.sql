-- Each sw match's periods.
SELECT * EXCLUDE (record_no) FROM sw_record_periods
