-- The officials of each sw record by role, each field from the last entry that has it.
SELECT record_no, league, season, matchId,
    CASE person ->> '$.type'
        WHEN 'Main' THEN 'refMain'
        WHEN 'Assistant referee 1' THEN 'refAss1'
        WHEN 'Assistant referee 2' THEN 'refAss2'
        WHEN 'Fourth official' THEN 'refFourth'
        WHEN 'Video Assistant Referee' THEN 'refVar'
        WHEN 'Assistant VAR Official' THEN 'refAssVar'
        ELSE replace(coalesce(person ->> '$.type', ''), ' ', '')
    END AS role,
    arg_max(person ->> '$.id', n) AS officialId,
    arg_max(person ->> '$.firstName', n) AS firstName,
    arg_max(person ->> '$.lastName', n) AS lastName
FROM (
    SELECT *, unnest(people) AS person, generate_subscripts(people, 1) AS n
    FROM (SELECT *, extra -> '$.matchOfficial[*]' AS people FROM sw_records)
)
GROUP BY ALL
