-- The last sighting of each match that no current landing lists.
SELECT * EXCLUDE (firstSeen, landings) FROM sw_matches_upsert
WHERE matchId NOT IN (SELECT matchId FROM match_sightings WHERE is_current)
