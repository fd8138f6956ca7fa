-- Each match's on-ball events, with the number of their possession.
SELECT *, (sum(starts::INT) OVER (PARTITION BY matchId ORDER BY seq))::INT AS possession
FROM (
    SELECT *, coalesce(
        teamId != lag(teamId) OVER play OR periodId != lag(periodId) OVER play
        OR clock - lag(clock) OVER play > 30 OR lag(typeId) OVER play IN (4, 5), true) AS starts
    FROM clean_events
    WHERE typeId IN (1, 2, 4, 5) AND teamId IS NOT NULL AND periodId IS NOT NULL
        AND clock IS NOT NULL
    WINDOW play AS (PARTITION BY matchId ORDER BY seq)
)
