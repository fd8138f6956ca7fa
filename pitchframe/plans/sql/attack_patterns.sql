-- The zone sequences in at least five routes and in one in 5,000, over all event files.
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT list_filter(zones, lambda z, i: i = 1 OR z != zones[i - 1]) AS route, ending,
        count(*) OVER () AS total, avg((ending IN (4, 5))::INT) OVER () AS usual
    FROM (
        SELECT arg_max(typeId, seq) AS ending,
            list((5 * least(floor(x / 10), 9) + least(floor(y / 20), 4))::INT ORDER BY seq)
                FILTER (typeId = 1 AND x IS NOT NULL AND y IS NOT NULL) AS zones
        FROM possession_events_of_all_files GROUP BY matchId, possession
    )
    WHERE len(zones) > 0
), grown AS (
    SELECT []::INT[] AS zones, route AS rest, ending, total, usual FROM routes
    UNION ALL
    SELECT list_append(zones, step), rest[list_position(rest, step) + 1:], ending, total, usual
    FROM (SELECT *, unnest(list_distinct(rest)) AS step FROM grown)
    QUALIFY count(*) OVER (PARTITION BY zones, step) >= greatest(5, total / 5000)
)
SELECT array_to_string(zones, '>') AS pattern, len(zones)::INT AS length, count(*) AS possessions,
    count(*) FILTER (ending IN (4, 5)) AS shots, count(*) FILTER (ending = 5) AS goals,
    shots / possessions / nullif(any_value(usual), 0) AS lift
FROM grown WHERE len(zones) > 1 GROUP BY zones
