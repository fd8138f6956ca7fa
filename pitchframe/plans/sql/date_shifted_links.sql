-- One-sided fixtures of the same teams that are each other's nearest within three days.
SELECT league, homeTeam, awayTeam, f.fmMatchId, s.swMatchId,
    f.matchDate AS fmDate, s.matchDate AS swDate, (s.matchDate - f.matchDate)::INT AS daysApart
FROM cross_feed_match_links AS f
JOIN cross_feed_match_links AS s USING (league, homeTeam, awayTeam)
WHERE f.status = 'fm_only' AND s.status = 'sw_only' AND abs(daysApart) <= 3
QUALIFY swDate = first_value(swDate) OVER (
        PARTITION BY league, homeTeam, awayTeam, fmDate ORDER BY abs(daysApart), swDate)
    AND fmDate = first_value(fmDate) OVER (
        PARTITION BY league, homeTeam, awayTeam, swDate ORDER BY abs(daysApart), fmDate)
