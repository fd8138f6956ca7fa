-- Results, fouls and cards per main referee.
SELECT refMainId AS refereeId, count(DISTINCT matchId) AS matches,
    count(DISTINCT matchId) FILTER (result = 'H') AS homeWins,
    count(DISTINCT matchId) FILTER (eventId IS NOT NULL) AS loggedMatches,
    count(*) FILTER (typeId = 3) AS fouls, count(*) FILTER (typeId = 6) AS cards,
    count(*) FILTER (typeId = 6 AND card = 'red') AS redCards,
    cards / nullif(loggedMatches, 0) AS cardsPerMatch
FROM wide_results LEFT JOIN clean_events USING (matchId)
WHERE refMainId IS NOT NULL GROUP BY refMainId
