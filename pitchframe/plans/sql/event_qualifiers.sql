-- Every qualifier of every event.
SELECT fileKey, position, n::INT AS qualifierPosition, matchId, e ->> '$.id' AS eventId,
    try_cast(q ->> '$.id' AS INT) AS qualifierId, q ->> '$.value' AS value
FROM (
    SELECT *, unnest(listed) AS q, generate_subscripts(listed, 1) AS n
    FROM (SELECT *, e -> '$.qualifier[*]' AS listed FROM event_documents)
)
