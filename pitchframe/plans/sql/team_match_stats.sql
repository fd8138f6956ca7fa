-- Each team's event counts in each match.
SELECT *, completedPasses / nullif(passes, 0) AS passAccuracy,
    passes / nullif(sum(passes) OVER (PARTITION BY matchId), 0) AS passShare
FROM (
    SELECT matchId, teamId, league, matchDate, count(*) FILTER (typeId = 1) AS passes,
        count(*) FILTER (typeId = 1 AND outcome = 1) AS completedPasses,
        count(*) FILTER (typeId = 2) AS tackles, count(*) FILTER (typeId = 3) AS fouls,
        count(*) FILTER (typeId IN (4, 5)) AS shots, count(*) FILTER (typeId = 5) AS goals,
        count(*) FILTER (typeId = 6) AS cards
    FROM clean_events WHERE teamId IS NOT NULL GROUP BY ALL
)
