-- The state of every wanted file on 1 March 2025, with files expiring after 30 days.
WITH leagues AS (
    SELECT 'fm' AS feed, league FROM fm_leagues UNION SELECT 'sw', league FROM sw_leagues
), seasons AS (
    SELECT 'fm' AS feed, league, season FROM fm_seasons
    UNION SELECT 'sw', league, season FROM sw_seasons
), wanted (feed, fileKey, kind, forced) AS (
    VALUES ('fm', 'allLeagues.json', 'catalog', false), ('sw', 'leagues.json', 'catalog', false)
    UNION SELECT feed, 'leagues/' || league || '.json', 'league', false FROM leagues
    UNION SELECT feed, 'seasons/' || league || '_' || season || '.html', 'season',
        season = '2024-2025'
    FROM seasons
    UNION SELECT 'fm', 'matches/' || league || '_' || season || '_' || matchId || '.html', 'match',
        false
    FROM fm_schedule WHERE matchStatus IN ('FT', 'AET', 'Pen')
), landed (feed, fileKey, kind, fetched_at) AS (
    SELECT feed, file_key, 'catalog', fetched_at FROM catalog_files
    UNION SELECT feed, file_key, 'league', fetched_at FROM league_files
    UNION SELECT 'fm', file_key, 'season', fetched_at FROM fm_season_files
    UNION SELECT 'sw', file_key, 'season', fetched_at FROM sw_season_files
    UNION SELECT 'fm', file_key, 'match', fetched_at FROM match_files
)
SELECT feed, fileKey, kind, max(fetched_at) AT TIME ZONE 'UTC' AS fetchedAt,
    CASE WHEN fetchedAt IS NULL THEN 'missing'
         WHEN bool_or(forced) THEN 'forced'
         WHEN fetchedAt < TIMESTAMP '2025-03-01' - INTERVAL 30 DAY THEN 'stale'
         ELSE 'fresh' END AS state
FROM wanted LEFT JOIN landed USING (feed, fileKey, kind)
WHERE fileKey IS NOT NULL GROUP BY feed, fileKey, kind
