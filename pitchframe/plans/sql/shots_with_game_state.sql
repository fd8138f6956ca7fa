-- Each shot with its distance, the score before it and its assist.
SELECT s.matchId, s.eventId, s.league, s.matchDate, s.teamId, s.playerId, s.bodyPart,
    s.typeId = 5 AS goal, sqrt(pow((100 - s.x) * 1.05, 2) + pow((50 - s.y) * 0.68, 2)) AS distance,
    count(*) FILTER (g.teamId = s.teamId) AS goalsFor,
    count(*) FILTER (g.teamId != s.teamId) AS goalsAgainst, a.playerId AS assistPlayerId
FROM clean_events AS s
LEFT JOIN clean_events AS g ON g.matchId = s.matchId AND g.seq < s.seq AND g.typeId = 5
LEFT JOIN clean_events AS a ON a.matchId = s.matchId AND a.seq = s.seq - 1
    AND a.typeId = 1 AND a.outcome = 1 AND a.teamId = s.teamId AND a.periodId = s.periodId
WHERE s.typeId IN (4, 5) AND s.teamId IS NOT NULL
GROUP BY ALL
