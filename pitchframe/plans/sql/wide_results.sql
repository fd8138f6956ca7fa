-- The usable results with all columns of their records.
SELECT *, scoreHomeFullTime AS homeGoals, scoreAwayFullTime AS awayGoals,
    ['A', 'D', 'H'][sign(homeGoals - awayGoals) + 2] AS result,
    coalesce(scoreHomeTotal, homeGoals) AS homeScore,
    coalesce(scoreAwayTotal, awayGoals) AS awayScore
FROM (
    SELECT * FROM sw_wide_records WHERE matchId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY origin DESC) = 1
)
WHERE matchStatus = 'Played' AND matchDate IS NOT NULL AND homeTeamId != awayTeamId
    AND scoreHomeFullTime >= 0 AND scoreAwayFullTime >= 0
