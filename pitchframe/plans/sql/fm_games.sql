-- The detail document of each completed fm match.
SELECT league, season, "match", matchId, details FROM fm_detailed_matches
