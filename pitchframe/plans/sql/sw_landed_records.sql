-- Every match record of every distinct sw season landing, current or not.
WITH landings AS (
    SELECT *, try_cast(body AS JSON) -> '$.allMatches[*]' AS records,
        row_number() OVER (
            PARTITION BY file_key, page_no ORDER BY fetched_at DESC, landing_id DESC) = 1
                AS is_current
    FROM (SELECT DISTINCT * FROM sw_season_files)
), listed AS (
    SELECT file_key, landing_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, is_current,
        unnest(records) AS r, generate_subscripts(records, 1) AS place
    FROM landings
), parts AS (
    SELECT * EXCLUDE (r), r -> '$.matchInfo' AS info, r -> '$.liveData' AS live,
        r -> '$.liveData.matchDetails' AS details
    FROM listed
)
SELECT *, info ->> '$.id' AS matchId, details ->> '$.matchStatus' AS matchStatus,
    try_cast(regexp_extract(replace(info ->> '$.date', 'Z', ''), '^\d{4}-\d\d-\d\d$') AS DATE)
        AS matchDate,
    info ->> '$.contestant[0].id' AS homeTeamId, info ->> '$.contestant[1].id' AS awayTeamId,
    try_cast(details ->> '$.scores.ft.home' AS INT) AS scoreHomeFullTime,
    try_cast(details ->> '$.scores.ft.away' AS INT) AS scoreAwayFullTime
FROM parts
