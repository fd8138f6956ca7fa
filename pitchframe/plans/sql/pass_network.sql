-- Completed passes between team-mates.
SELECT a.teamId, a.playerId AS passerId, b.playerId AS receiverId,
    count(*) AS passes, count(DISTINCT a.matchId) AS matches,
    avg(sqrt(pow((a.endX - a.x) * 1.05, 2) + pow((a.endY - a.y) * 0.68, 2))) AS meanLength
FROM clean_events AS a JOIN clean_events AS b ON b.matchId = a.matchId AND b.seq = a.seq + 1
WHERE a.typeId = 1 AND a.outcome = 1
    AND a.teamId = b.teamId AND a.periodId = b.periodId AND a.playerId != b.playerId
GROUP BY ALL
