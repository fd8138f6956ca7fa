-- The paths and JSON types that occur in events.
SELECT path, jsonType, count(*) AS events, count(DISTINCT fileKey) AS files,
    min(matchDate) AS firstDate, max(matchDate) AS lastDate
FROM event_values GROUP BY ALL
