-- Each league's latest match date with an event file.
SELECT league, max(matchDate) AS latestDate, count(*) AS files, max(fetchedAt) AS lastFetchedAt
FROM parse_event_key WHERE league IS NOT NULL GROUP BY league
