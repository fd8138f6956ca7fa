-- Every landed event with its declared fields.
SELECT league, "match", matchId, matchDate, fileKey, position, e ->> '$.id' AS id,
    try_cast(e ->> '$.typeId' AS INT) AS typeId, try_cast(e ->> '$.periodId' AS INT) AS periodId,
    try_cast(e ->> '$.timeMin' AS INT) AS timeMin, try_cast(e ->> '$.timeSec' AS INT) AS timeSec,
    e ->> '$.contestantId' AS contestantId, e ->> '$.player.id' AS playerId,
    try_cast(e ->> '$.outcome' AS INT) AS outcome,
    try_cast(e ->> '$.x' AS DOUBLE) AS x, try_cast(e ->> '$.y' AS DOUBLE) AS y,
    if(json_type(e, '$.qualifier') = 'ARRAY', json_array_length(e, '$.qualifier'), NULL)::INT
        AS qualifierCount
FROM event_documents
