-- The played sw matches whose event file is missing.
SELECT * FROM (
    SELECT league, season, matchId,
        'events/' || league || '_' || matchDate || ' ' || replace("match", '/',
            '') || '_' || matchId
            || '.html' AS fileKey
    FROM sw_matches WHERE matchStatus = 'Played'
) ANTI JOIN event_files ON file_key = fileKey
