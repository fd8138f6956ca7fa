-- The core columns of the sw match table.
SELECT league, leagueId, season, seasonId, "match", matchId, matchRound, matchDate, matchStatus,
    homeTeam, homeTeamId, awayTeam, awayTeamId, scoreHomeFullTime, scoreAwayFullTime, url
FROM sw_matches
