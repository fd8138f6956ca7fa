-- Each team's longest run of each kind.
WITH numbered AS (
    SELECT teamId, matchDate, earned, count(*) OVER (PARTITION BY teamId) AS total,
        row_number() OVER (PARTITION BY teamId ORDER BY matchDate, matchId) AS n
    FROM team_sides
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY teamId, kind ORDER BY n) AS island
    FROM numbered
    JOIN (VALUES ('winning', 3), ('unbeaten', 3), ('unbeaten', 1), ('losing', 0))
        AS kinds (kind, earned)
        USING (earned)
)
SELECT teamId, kind, count(*) AS matches, min(matchDate) AS startDate, max(matchDate) AS endDate,
    max(n) = max(total) AS ongoing
FROM islands GROUP BY teamId, kind, island
QUALIFY row_number() OVER (PARTITION BY teamId, kind ORDER BY count(*) DESC, island) = 1
