-- The officials' columns of the wide sw table.
SELECT league, season, matchId, COLUMNS('^ref') FROM sw_matches
