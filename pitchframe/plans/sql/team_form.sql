-- Each team's last five matches before each of its matches.
SELECT teamId, matchId, matchDate, isHome, earned AS points,
    (count(*) OVER recent)::INT AS formMatches,
    coalesce(sum(earned) OVER recent, 0)::BIGINT AS formPoints,
    coalesce(sum(scored) OVER recent, 0)::BIGINT AS formGoalsFor,
    coalesce(sum(conceded) OVER recent, 0)::BIGINT AS formGoalsAgainst,
    (matchDate - max(matchDate) OVER recent)::INT AS restDays
FROM team_sides
WINDOW recent AS (
    PARTITION BY teamId ORDER BY matchDate, matchId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
