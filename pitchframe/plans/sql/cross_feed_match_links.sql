-- Each fixture with its id in both feeds, and whether they agree.
SELECT league, matchDate, homeTeam, awayTeam, min(fm) AS fmMatchId, min(sw) AS swMatchId,
    CASE WHEN count(sw) = 0 THEN 'fm_only'
         WHEN count(fm) = 0 THEN 'sw_only'
         WHEN count(DISTINCT fm) > 1 OR count(DISTINCT sw) > 1 THEN 'ambiguous'
         WHEN count(DISTINCT (home, away)) FILTER (home IS NOT NULL AND away IS NOT NULL) > 1
             THEN 'score_conflict'
         ELSE 'linked' END AS status
FROM (
    SELECT league, matchDate::DATE AS matchDate, homeTeam, awayTeam, matchId AS fm, NULL AS sw,
        scoreHomeFullTime AS home, scoreAwayFullTime AS away
    FROM fm_schedule
    UNION ALL
    SELECT league, matchDate, homeTeam, awayTeam, NULL, matchId, scoreHomeTotal, scoreAwayTotal
    FROM sw_matches
)
WHERE coalesce(fm, sw) IS NOT NULL AND matchDate IS NOT NULL
    AND homeTeam IS NOT NULL AND awayTeam IS NOT NULL
GROUP BY ALL
