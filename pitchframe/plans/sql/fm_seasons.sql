-- The seasons of each fm league.
SELECT league, listed AS seasonId, leagueId, replace(listed, '/', '-') AS season,
    leagueUrl || '?season=' || listed AS seasonUrl
FROM fm_leagues JOIN listed_seasons ON feed = 'fm' AND file_key = 'leagues/' || league || '.json'
