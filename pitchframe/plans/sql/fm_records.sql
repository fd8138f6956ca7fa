-- The match records on the current pages of each fm season, as text.
WITH current_pages AS (
    SELECT file_key, page_no, try_cast(body AS JSON) -> '$.matches.allMatches[*]' AS records
    FROM fm_season_files
    QUALIFY row_number() OVER (
        PARTITION BY file_key, page_no ORDER BY fetched_at DESC, landing_id DESC) = 1
), listed AS (
    SELECT file_key, page_no, unnest(records) AS r, generate_subscripts(records, 1)::INT AS position
    FROM current_pages
)
SELECT fm_seasons.*, file_key AS fileKey, page_no AS pageNo, position,
    r ->> '$.id' AS matchId, r ->> '$.roundName' AS matchRound,
    r ->> '$.status.reason.short' AS matchStatus,
    r ->> '$.home.name' AS homeTeam, r ->> '$.home.id' AS homeTeamId,
    r ->> '$.away.name' AS awayTeam, r ->> '$.away.id' AS awayTeamId,
    r ->> '$.status.utcTime' AS utcTime, r ->> '$.status.scoreStr' AS scoreStr,
    r ->> '$.pageUrl' AS pageUrl,
    CASE
        WHEN regexp_full_match(utcTime,
            '\d{4}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast(utcTime AS TIMESTAMP)
        WHEN regexp_matches(utcTime, '^\d{4}-\d\d-\d\d[T ]')
            THEN try_cast(utcTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        ELSE try_strptime(utcTime, '%d %b %Y %H:%M')
    END AS kickoff,
    try_cast(regexp_extract(scoreStr, '^\s*(\d+)\s*(-|$)', 1) AS INT) AS home,
    try_cast(regexp_extract(scoreStr, '^[^-]*-\s*(\d+)\s*(-|$)', 1) AS INT) AS away
FROM fm_seasons JOIN listed ON file_key = 'seasons/' || league || '_' || season || '.html'
