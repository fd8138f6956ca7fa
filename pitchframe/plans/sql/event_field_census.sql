-- When each league first had each path and JSON type, over all event files.
SELECT league, path, jsonType, min(fetchedAt) AS firstFetchedAt
FROM event_values_of_all_files JOIN parse_event_key_of_all_files USING (fileKey) GROUP BY ALL
