-- The matches of both feeds under one set of columns.
SELECT 'fm' AS feed, league, season, "match", matchId, matchDate::DATE AS matchDate,
    fm_schedule.matchDate AS kickoff, NULL AS matchTime, matchStatus,
    coalesce(matchStatus IN ('FT', 'AET', 'Pen'), false) AS completed,
    homeTeam, awayTeam, scoreHomeFullTime, scoreAwayFullTime,
    NULL AS stage, NULL AS venue, NULL AS matchAttendance, NULL AS matchVar
FROM fm_schedule
UNION ALL
SELECT 'sw', league, season, "match", matchId, matchDate, NULL, matchTime, matchStatus,
    coalesce(matchStatus = 'Played', false), homeTeam, awayTeam, scoreHomeFullTime,
    scoreAwayFullTime,
    stage, venue, matchAttendance, matchVar
FROM sw_matches
