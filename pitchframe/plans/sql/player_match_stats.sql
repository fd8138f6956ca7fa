-- Each player's event counts per match and team.
SELECT matchId, playerId, teamId, count(*) FILTER (typeId = 1) AS passes,
    count(*) FILTER (typeId = 1 AND outcome = 1) AS completedPasses,
    count(*) FILTER (typeId = 2) AS tackles, count(*) FILTER (typeId = 3) AS fouls,
    count(*) FILTER (typeId IN (4, 5)) AS shots, count(*) FILTER (typeId = 5) AS goals,
    count(*) FILTER (typeId = 6 AND card = 'yellow') AS yellowCards,
    count(*) FILTER (typeId = 6 AND card = 'red') AS redCards
FROM clean_events WHERE playerId IS NOT NULL GROUP BY ALL
