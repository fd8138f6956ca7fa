-- Each player's runs of appearances for one team.
WITH appearances AS (
    SELECT playerId, matchDate, arg_min(teamId, seq) AS teamId,
        row_number() OVER (PARTITION BY playerId ORDER BY matchDate, matchId) AS n
    FROM clean_events WHERE playerId IS NOT NULL AND teamId IS NOT NULL
    GROUP BY playerId, matchDate, matchId
)
SELECT playerId, (row_number() OVER career)::INT AS spell, teamId,
    lag(teamId) OVER career AS previousTeamId,
    min(matchDate) AS firstDate, max(matchDate) AS lastDate, count(*) AS matches
FROM (
    SELECT *, n - row_number() OVER (PARTITION BY playerId, teamId ORDER BY n) AS island
    FROM appearances
)
GROUP BY playerId, teamId, island
WINDOW career AS (PARTITION BY playerId ORDER BY min(n))
