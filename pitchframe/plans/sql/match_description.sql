-- The dated title of each sw match.
SELECT league, season, matchId, matchDate, "match", matchDate || ' ' || "match" AS matchDescription
FROM sw_matches
