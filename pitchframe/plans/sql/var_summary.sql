-- Use and outcome of video reviews per league season.
WITH watched AS (
    SELECT league, season, count(DISTINCT matchId) AS varMatches
    FROM sw_matches WHERE matchVar AND matchStatus = 'Played' AND matchId IS NOT NULL GROUP BY ALL
), held AS (
    SELECT DISTINCT * EXCLUDE (leagueId, seasonId, "match", matchDate)
    FROM sw_review_rows WHERE matchStatus = 'Played' AND matchId IS NOT NULL AND NOT placeholder
)
SELECT league, season, varMatches, count(DISTINCT matchId) AS reviewedMatches,
    count(matchId) AS reviews, count(*) FILTER (decision = 'Overturned') AS overturned,
    reviews / varMatches AS reviewsPerMatch, overturned / nullif(count(decision), 0) AS overturnRate
FROM watched LEFT JOIN held USING (league, season) GROUP BY league, season, varMatches
