-- Each alias walked step by step until its name repeats or is no alias.
WITH RECURSIVE walk (alias, name, visited) AS (
    SELECT alias, alias, [alias] FROM team_aliases
    UNION ALL
    SELECT walk.alias, step.team, list_append(visited, step.team)
    FROM walk JOIN team_aliases AS step ON step.alias = walk.name
    WHERE NOT list_contains(visited, step.team)
)
SELECT alias, team, name AS finalTeam, (len(visited) - 1)::INT AS hops, name IS NULL AS cyclic
FROM team_aliases
LEFT JOIN (
    SELECT * FROM walk WHERE name NOT IN (SELECT alias FROM team_aliases WHERE alias != team)
) USING (alias)
