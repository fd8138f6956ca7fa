-- Video reviews and placeholders, with their match's status.
SELECT league, leagueId, season, seasonId, "match", matchId, matchDate,
    try_cast(v ->> '$.periodId' AS INT) AS matchPeriod, v ->> '$.timeMinSec' AS matchTimestamp,
    v ->> '$.optaEventId' AS optaEventId,
    v ->> '$.optaEventUnderReviewId' AS optaEventUnderReviewId,
    v ->> '$.playerName' AS player, v ->> '$.playerId' AS playerId, v ->> '$.type' AS type,
    v ->> '$.decision' AS decision, v ->> '$.outcome' AS outcome, v ->> '$.contestantId' AS teamId,
    matchStatus, reviews IS NULL AS placeholder
FROM (
    SELECT *, unnest(reviews) AS v FROM sw_wide_records
    UNION ALL
    SELECT *, NULL FROM sw_wide_records WHERE reviews IS NULL AND matchVar
)
