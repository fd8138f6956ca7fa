-- Two-legged ties with their aggregate score and winner.
SELECT b.matchId AS secondLegId, a.matchId AS firstLegId, b.league, b.season, b.homeTeamId,
    b.awayTeamId,
    b.homeScore::BIGINT + if(a.homeTeamId = b.homeTeamId, a.homeScore, a.awayScore)
        AS homeAggregate,
    b.awayScore::BIGINT + if(a.homeTeamId = b.awayTeamId, a.homeScore, a.awayScore)
        AS awayAggregate,
    CASE sign(coalesce(nullif(homeAggregate - awayAggregate, 0),
        b.scoreHomePenalty - b.scoreAwayPenalty))
        WHEN 1 THEN b.homeTeamId WHEN -1 THEN b.awayTeamId END AS winnerId,
    winnerId = b.matchAggregateWinnerId AS agrees
FROM wide_results AS b JOIN wide_results AS a ON a.matchId = b.matchRelatedMatchId
WHERE a.matchLeg = '1' AND b.matchLeg = '2'
    AND a.homeTeamId IN (b.homeTeamId, b.awayTeamId)
        AND a.awayTeamId IN (b.homeTeamId, b.awayTeamId)
