-- The event files with their league's mark.
SELECT fileKey, league, matchDate, "match", matchId,
    max(matchDate) OVER (PARTITION BY league) AS latestDate
FROM parse_event_key
