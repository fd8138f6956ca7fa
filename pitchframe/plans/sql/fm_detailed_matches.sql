-- Completed fm matches with the current landing of their detail file.
SELECT fm_schedule.*, if(json_valid(body), body, NULL) AS details
FROM fm_schedule
JOIN (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY fetched_at DESC, landing_id DESC) = 1
) ON file_key = 'matches/' || league || '_' || season || '_' || matchId || '.html'
WHERE matchStatus IN ('FT', 'AET', 'Pen')
