-- The seasons of each sw league, read from their links.
SELECT league, regexp_extract_all(link, '/soccer/.*\d{4}/(.*)/[a-z]+', 1)[1] AS seasonId, leagueId,
    nullif(regexp_extract(link, '\b\d{4}(-\d{4})?\b'), '') AS season, link AS url
FROM sw_leagues
JOIN (SELECT *, replace(listed, 'fixtures', 'results') AS link FROM listed_seasons)
    ON feed = 'sw' AND file_key = 'leagues/' || league || '.json'
