-- Goals, results and attendance by season, by league and overall.
SELECT CASE grouping(league, season) WHEN 0 THEN 'season' WHEN 1 THEN 'league' ELSE 'all' END
    AS level,
    league, season, count(*) AS matches, avg(homeGoals + awayGoals) AS goalsPerMatch,
    avg((result = 'H')::INT) AS homeWinShare, avg((result = 'D')::INT) AS drawShare,
    avg(matchAttendance) FILTER (matchAttendance > 0) AS meanAttendance,
    median(matchAttendance) FILTER (matchAttendance > 0) AS medianAttendance
FROM wide_results GROUP BY ROLLUP (league, season) HAVING count(*) > 0
