-- fm's games with their documents, and sw's matches with their number of events.
SELECT 'fm' AS feed, league, season, "match", matchId, matchStatus, scoreHomeFullTime,
    scoreAwayFullTime, details, NULL::BIGINT AS events
FROM fm_detailed_matches
UNION ALL
SELECT 'sw', league, season, "match", matchId, matchStatus, scoreHomeFullTime, scoreAwayFullTime,
    NULL, coalesce(events, 0)
FROM sw_matches_core
LEFT JOIN (SELECT league, matchId, count(*) AS events FROM sw_events GROUP BY ALL)
    USING (league, matchId)
