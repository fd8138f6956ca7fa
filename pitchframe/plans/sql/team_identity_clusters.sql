-- Team ids joined into clubs by the transitive closure of shared names.
WITH RECURSIVE named AS (
    SELECT feed, teamId, feed || ':' || teamId AS node, name FROM team_names
    WHERE teamId IS NOT NULL
), reach (feed, teamId, node) AS (
    SELECT feed, teamId, node FROM named
    UNION
    SELECT reach.feed, reach.teamId, b.node
    FROM reach JOIN named AS a USING (node) JOIN named AS b ON a.name = b.name AND a.name != ''
)
SELECT *, count(*) OVER (PARTITION BY clusterId) AS members
FROM (SELECT feed, teamId, min(node) AS clusterId FROM reach GROUP BY ALL)
