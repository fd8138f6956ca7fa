-- The current landing of each complete log, and the event files that have no such log.
SELECT file_key, body, fetched_at, landing_id FROM full_event_files
QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY fetched_at DESC, landing_id DESC) = 1
UNION ALL
SELECT file_key, body, fetched_at, NULL FROM event_files ANTI JOIN full_event_files USING (file_key)
