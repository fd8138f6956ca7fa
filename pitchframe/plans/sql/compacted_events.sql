-- Merging parts changes no row.
SELECT * FROM sw_events
