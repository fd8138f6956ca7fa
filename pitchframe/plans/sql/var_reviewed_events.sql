-- Each review with the event that it examined.
SELECT DISTINCT v.matchId, optaEventId AS reviewEventId, optaEventUnderReviewId AS reviewedEventId,
    type, decision, seen.eventId IS NOT NULL AS found, seen.typeId, seen.playerId, seen.x, seen.y,
    own.clock - seen.clock AS delaySeconds
FROM sw_var_reviews AS v
LEFT JOIN clean_events AS seen ON seen.matchId = v.matchId AND seen.eventId = optaEventUnderReviewId
LEFT JOIN clean_events AS own ON own.matchId = v.matchId AND own.eventId = optaEventId
WHERE v.matchId IS NOT NULL AND coalesce(optaEventId, optaEventUnderReviewId) IS NOT NULL
