-- Season and event payloads counted by state.
WITH landings AS (
    SELECT DISTINCT 'fm_season_files' AS tableName, '$.matches.allMatches' AS path, *
    FROM fm_season_files
    UNION ALL BY NAME
    SELECT DISTINCT 'sw_season_files' AS tableName, '$.allMatches' AS path, * FROM sw_season_files
    UNION ALL BY NAME
    SELECT 'event_files' AS tableName, '$.allEvents' AS path, * FROM event_files
), assessed AS (
    SELECT tableName, strlen(body) AS size, json_extract(try_cast(body AS JSON), path) AS listed,
        CASE
            WHEN row_number() OVER (
                PARTITION BY tableName, file_key, page_no ORDER BY fetched_at DESC,
                landing_id DESC) > 1
                THEN 'superseded'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
            WHEN json_array_length(listed) = 0 THEN 'empty_list'
            ELSE 'ok'
        END AS state
    FROM landings
)
SELECT tableName, state, count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes,
    sum(if(state = 'ok', json_array_length(listed), 0))::BIGINT AS records
FROM assessed GROUP BY ALL
