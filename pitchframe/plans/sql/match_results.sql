-- The latest record of each match, if it is a complete result.
SELECT matchId, league, season, stageGroup, matchDate, homeTeamId, homeTeam, awayTeamId, awayTeam,
    homeGoals, awayGoals, result
FROM wide_results
