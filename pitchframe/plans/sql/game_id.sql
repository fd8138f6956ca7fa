-- The fm match titles and their parts.
SELECT league, season, matchId, matchDate, homeTeam, awayTeam, "match" FROM fm_schedule
