-- Played matches per league season, and how many have an event file and events.
SELECT league, season, coalesce(season >= events_from, false) AS expected,
    count(DISTINCT matchId) AS played,
    count(DISTINCT matchId) FILTER (filed) AS withFile,
    count(DISTINCT matchId) FILTER (logged) AS withEvents,
    withEvents / played AS coverage
FROM sw_matches JOIN league_registry USING (league)
LEFT JOIN (SELECT DISTINCT league, matchId, true AS filed FROM parse_event_key)
    USING (league, matchId)
LEFT JOIN (SELECT DISTINCT league, matchId, true AS logged FROM sw_events) USING (league, matchId)
WHERE matchStatus = 'Played' AND matchId IS NOT NULL
GROUP BY league, season, events_from
