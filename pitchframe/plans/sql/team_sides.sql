-- Each result as each of its teams saw it.
SELECT *, CASE sign(scored - conceded) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END AS earned
FROM (
    SELECT *, homeTeamId AS teamId, homeTeam AS name, true AS isHome,
        homeGoals AS scored, awayGoals AS conceded
    FROM match_results
    UNION ALL
    SELECT *, awayTeamId, awayTeam, false, awayGoals, homeGoals FROM match_results
)
