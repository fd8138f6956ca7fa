-- Every event of all event files, with the landing of its complete log.
SELECT e.*, landing_id AS landingId
FROM sw_events_of_all_files e JOIN all_event_files ON file_key = fileKey
