-- Events per league, type and zone.
SELECT *, events / sum(events) OVER (PARTITION BY league, typeId) AS share
FROM (
    SELECT league, typeId, least(floor(x / 10), 9)::INT AS zoneX,
        least(floor(y / 20), 4)::INT AS zoneY,
        count(*) AS events, count(*) FILTER (outcome = 1) AS successful
    FROM clean_events WHERE typeId IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
)
