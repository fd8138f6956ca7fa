-- Published scores beside the goals in the event log.
SELECT matchId, r.league, season, homeScore, awayScore,
    count(*) FILTER (typeId = 5 AND teamId = homeTeamId) AS homeEventGoals,
    count(*) FILTER (typeId = 5 AND teamId = awayTeamId) AS awayEventGoals,
    count(*) FILTER (typeId = 5) - homeEventGoals - awayEventGoals AS unassignedGoals,
    [homeEventGoals, awayEventGoals, unassignedGoals] = [homeScore, awayScore, 0] AS agrees
FROM wide_results AS r JOIN clean_events USING (matchId)
GROUP BY matchId, r.league, season, homeScore, awayScore
