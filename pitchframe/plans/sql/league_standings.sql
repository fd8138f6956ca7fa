-- The table of each league season and group.
SELECT *, (rank() OVER (
    PARTITION BY league, season, stageGroup
    ORDER BY points DESC, goalsFor - goalsAgainst DESC, goalsFor DESC))::INT AS rank
FROM (
    SELECT league, season, stageGroup, teamId, last(name ORDER BY matchDate, matchId) AS team,
        count(*) AS played, count(*) FILTER (earned = 3) AS won,
        count(*) FILTER (earned = 1) AS drawn, count(*) FILTER (earned = 0) AS lost,
        sum(scored)::BIGINT AS goalsFor, sum(conceded)::BIGINT AS goalsAgainst,
        sum(earned)::BIGINT AS points
    FROM team_sides GROUP BY ALL
)
