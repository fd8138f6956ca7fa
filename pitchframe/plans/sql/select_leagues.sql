-- The event files of registered leagues.
SELECT league, fileKey
FROM parse_event_key JOIN league_registry USING (league) WHERE sw_name IS NOT NULL
