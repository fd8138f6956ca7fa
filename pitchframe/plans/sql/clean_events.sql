-- One ordered log per match, from its latest file with events.
WITH kept AS (
    SELECT sw_events.*, 60 * timeMin::BIGINT + timeSec AS clock
    FROM sw_events JOIN event_files ON file_key = fileKey
    QUALIFY rank() OVER (PARTITION BY matchId ORDER BY fetched_at DESC, fileKey DESC) = 1
        AND id IS NOT NULL AND position = max(position) OVER (PARTITION BY fileKey, id)
), qualified AS (
    SELECT fileKey, position,
        try_cast(first(value ORDER BY qualifierPosition) FILTER (qualifierId = 1) AS DOUBLE) AS toX,
        try_cast(first(value ORDER BY qualifierPosition) FILTER (qualifierId = 2) AS DOUBLE) AS toY,
        first(value ORDER BY qualifierPosition) FILTER (qualifierId = 3) AS bodyPart,
        first(value ORDER BY qualifierPosition) FILTER (qualifierId = 4) AS card
    FROM event_qualifiers GROUP BY ALL
)
SELECT matchId, id AS eventId, league, matchDate,
    (row_number() OVER (PARTITION BY matchId ORDER BY periodId, clock, position))::INT AS seq,
    periodId, clock, typeId, contestantId AS teamId, playerId, outcome,
    if(x BETWEEN 0 AND 100, x, NULL) AS x, if(y BETWEEN 0 AND 100, y, NULL) AS y,
    if(toX BETWEEN 0 AND 100, toX, NULL) AS endX, if(toY BETWEEN 0 AND 100, toY, NULL) AS endY,
    bodyPart, card
FROM kept LEFT JOIN qualified USING (fileKey, position)
