-- The sw matches of seasons with events.
SELECT league, season, matchId, matchStatus
FROM sw_matches JOIN league_registry USING (league) WHERE season >= events_from
