-- Each event of the registered leagues' files as JSON.
SELECT * EXCLUDE (listed), unnest(listed) AS e, generate_subscripts(listed, 1)::INT AS position
FROM (
    SELECT parse_event_key.*, try_cast(body AS JSON) -> '$.allEvents[*]' AS listed
    FROM parse_event_key SEMI JOIN select_leagues USING (fileKey) JOIN event_files
        ON file_key = fileKey
)
