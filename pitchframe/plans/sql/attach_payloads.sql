-- The current landing of each page of each sw season.
SELECT league, season, file_key AS fileKey, page_no AS pageNo, landing_id AS landingId,
    fetched_at AT TIME ZONE 'UTC' AS fetchedAt, strlen(body)::INT AS bytes
FROM sw_seasons
JOIN (
    SELECT * FROM sw_season_files
    QUALIFY row_number() OVER (
        PARTITION BY file_key, page_no ORDER BY fetched_at DESC, landing_id DESC) = 1
) ON file_key = 'seasons/' || league || '_' || season || '.html'
