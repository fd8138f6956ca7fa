-- Each event file of a registered league, with its number of events and its league's mark.
SELECT league, fileKey, matchDate, coalesce(events, 0) AS events, latestDate
FROM parse_event_key SEMI JOIN select_leagues USING (fileKey)
JOIN high_water_marks USING (league)
LEFT JOIN (SELECT fileKey, count(*) AS events FROM sw_events GROUP BY fileKey) USING (fileKey)
