-- The record of each pair of teams.
SELECT teamId AS teamA, greatest(homeTeamId, awayTeamId) AS teamB, count(*) AS matches,
    count(*) FILTER (earned = 3) AS winsA, count(*) FILTER (earned = 1) AS draws,
    count(*) FILTER (earned = 0) AS winsB,
    sum(scored)::BIGINT AS goalsA, sum(conceded)::BIGINT AS goalsB,
    last(matchId ORDER BY matchDate, matchId) AS lastMatchId, max(matchDate) AS lastDate
FROM team_sides WHERE teamId = least(homeTeamId, awayTeamId) GROUP BY ALL
