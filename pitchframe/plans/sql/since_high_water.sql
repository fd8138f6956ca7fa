-- The sw matches from their league's mark on.
SELECT league, season, matchId, matchDate
FROM sw_matches LEFT JOIN high_water_marks USING (league)
WHERE matchDate >= latestDate OR (latestDate IS NULL AND matchDate IS NOT NULL)
