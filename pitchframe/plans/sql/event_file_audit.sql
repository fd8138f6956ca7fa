-- Event files with the first problem that applies to each.
SELECT * FROM (
    SELECT fileKey, league, matchId,
        CASE
            WHEN league IS NULL THEN 'unparsed_name'
            WHEN sw_name IS NULL THEN 'unknown_league'
            WHEN row_number() OVER (
                PARTITION BY matchId, sw_name IS NULL ORDER BY fetchedAt DESC, fileKey DESC) > 1
                THEN 'superseded'
            WHEN NOT EXISTS (FROM sw_matches AS m WHERE m.matchId = f.matchId) THEN 'unknown_match'
            WHEN NOT EXISTS (
                FROM sw_matches AS m
                WHERE m.matchId = f.matchId AND m.league = f.league AND m.matchDate = f.matchDate
                    AND replace(m."match", '/', '') = f."match"
            ) THEN 'name_differs'
        END AS problem
    FROM parse_event_key AS f LEFT JOIN league_registry USING (league)
)
WHERE problem IS NOT NULL
