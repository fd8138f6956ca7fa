-- The keys in each event file's name.
SELECT file_key AS fileKey, fetched_at AT TIME ZONE 'UTC' AS fetchedAt,
    if(day IS NULL, NULL, part.league) AS league, if(day IS NULL, NULL, part.title) AS "match",
    if(day IS NULL, NULL, part.id) AS matchId, day AS matchDate
FROM (
    SELECT *, try_cast(part.day AS DATE) AS day
    FROM (
        SELECT file_key, fetched_at, regexp_extract(
            file_key, '(?s)^events/([^_]+)_(\d{4}-\d\d-\d\d) (.*)_([^_]+)\.html$',
            ['league', 'day', 'title', 'id']) AS part
        FROM event_files
    )
)
