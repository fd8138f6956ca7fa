-- The team columns of the wide sw table.
SELECT league, season, matchId, COLUMNS('^(?:home|away)Team') FROM sw_matches
