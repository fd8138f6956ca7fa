-- All fm matches in calendar order.
SELECT row_number() OVER (ORDER BY matchDate, league, season, matchId, "match") AS position,
    matchDate, league, season, matchId, "match"
FROM fm_schedule
