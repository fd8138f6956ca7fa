-- Each match of both feeds with its link, whether it is loaded, and whether its events are due.
SELECT 'fm' AS feed, league, season, "match", matchId, url,
    EXISTS (
        SELECT 1 FROM fm_games g
        WHERE g.league = m.league AND g.season = m.season AND g.matchId = m.matchId
            AND details IS NOT NULL) AS loaded,
    false AS inBacklog
FROM fm_schedule m
UNION ALL
SELECT 'sw', league, season, "match", matchId, url,
    EXISTS (SELECT 1 FROM sw_events e WHERE e.league = m.league AND e.matchId = m.matchId),
    EXISTS (
        SELECT 1 FROM sw_event_backlog b
        WHERE b.league = m.league AND b.season = m.season AND b.matchId = m.matchId)
FROM sw_matches m
