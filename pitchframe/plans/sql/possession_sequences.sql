-- Each match's on-ball events cut into possessions.
SELECT matchId, possession, teamId, periodId,
    arg_min(clock, seq) AS startClock, arg_max(clock, seq) AS endClock,
    count(*) AS events, count(*) FILTER (typeId = 1) AS passes,
    CASE arg_max(typeId, seq) WHEN 5 THEN 'goal' WHEN 4 THEN 'shot' ELSE 'lost' END AS ending
FROM possession_events
GROUP BY ALL
