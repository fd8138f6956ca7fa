-- The fm match records under public names.
SELECT league, season, matchId, matchRound, matchStatus, homeTeam, homeTeamId, awayTeam, awayTeamId,
    utcTime, scoreStr, pageUrl
FROM fm_records
