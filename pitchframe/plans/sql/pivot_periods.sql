-- The period columns of the wide sw table.
SELECT league, season, matchId, COLUMNS('^matchPeriod\d') FROM sw_matches
