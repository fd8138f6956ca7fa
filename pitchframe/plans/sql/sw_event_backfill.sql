-- Every played and covered match whose event file is missing.
SELECT DISTINCT league, season, matchDate, matchTime, "match", matchId,
    'events/' || league || '_' || matchDate || ' ' || replace("match", '/', '') || '_' || matchId
        || '.html' AS fileKey,
    coalesce(matchDate < latestDate, false) AS behindMark
FROM sw_matches JOIN league_registry USING (league) LEFT JOIN high_water_marks USING (league)
WHERE matchStatus = 'Played' AND season >= events_from
    AND fileKey IS NOT NULL AND fileKey NOT IN (SELECT file_key FROM event_files)
