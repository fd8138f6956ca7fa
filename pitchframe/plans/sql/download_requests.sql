-- One request for each file that is due on 1 March 2025, and for each file of the event backlog.
WITH askers (feed, fileKey, leagueId, seasonId, matchId, link) AS (
    SELECT 'fm', 'leagues/' || league || '.json', leagueId, NULL, NULL, NULL FROM fm_leagues
    UNION ALL
    SELECT 'sw', 'leagues/' || league || '.json', leagueId, NULL, NULL, url FROM sw_leagues
    UNION ALL
    SELECT 'fm', 'seasons/' || league || '_' || season || '.html', leagueId, seasonId, NULL, NULL
    FROM fm_seasons
    UNION ALL
    SELECT 'sw', 'seasons/' || league || '_' || season || '.html', leagueId, seasonId, NULL, NULL
    FROM sw_seasons
    UNION ALL
    SELECT 'fm', 'matches/' || league || '_' || season || '_' || matchId || '.html',
        leagueId, seasonId, matchId, NULL
    FROM fm_schedule WHERE matchStatus IN ('FT', 'AET', 'Pen')
    UNION ALL
    SELECT 'sw', fileKey, leagueId, seasonId, matchId, NULL
    FROM sw_event_backlog JOIN sw_matches USING (league, season, matchDate, "match", matchId)
    WHERE matchStatus = 'Played'
), due AS (
    SELECT feed, fileKey, kind, state FROM fetch_plan WHERE state != 'fresh'
    UNION SELECT 'sw', fileKey, 'events', 'missing' FROM sw_event_backlog
)
SELECT feed, fileKey, kind, state, leagueId, seasonId, matchId,
    CASE feed || ' ' || kind
        WHEN 'fm catalog' THEN 'allLeagues'
        WHEN 'fm league' THEN 'leagues?id=' || leagueId
        WHEN 'fm season' THEN 'leagues?id=' || leagueId || '&season=' || seasonId
        WHEN 'fm match' THEN 'matchDetails?matchId=' || matchId
        WHEN 'sw catalog' THEN '/en_GB/soccer/competitions'
        WHEN 'sw league' THEN replace(link, 'fixtures', 'results')
        WHEN 'sw season' THEN 'match?tmcl=' || seasonId
        WHEN 'sw events' THEN 'matchevent/' || matchId END AS request,
    CASE feed || ' ' || kind
        WHEN 'sw catalog' THEN 'continents' WHEN 'sw league' THEN 'allAvailableSeasons'
        WHEN 'sw season' THEN 'allMatches' WHEN 'sw events' THEN 'allEvents' END AS varName
FROM due LEFT JOIN askers USING (feed, fileKey)
QUALIFY row_number() OVER (
    PARTITION BY feed, fileKey ORDER BY leagueId, seasonId, matchId, link) = 1
