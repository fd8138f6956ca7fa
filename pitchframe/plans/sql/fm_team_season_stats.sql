-- Season averages of the statistics in the fm detail documents.
WITH games AS (
    SELECT DISTINCT league, season, matchId, homeTeamId, awayTeamId,
        details -> '$.stats[*]' AS stats
    FROM fm_detailed_matches
), entries AS (
    SELECT *, entry ->> 'key' AS stat
    FROM (SELECT *, unnest(stats) AS entry, generate_subscripts(stats, 1) AS place FROM games)
    QUALIFY place = max(place)
        OVER (PARTITION BY league, season, matchId, homeTeamId, awayTeamId, stat)
), sides AS (
    SELECT league, season, stat, unnest([homeTeamId, awayTeamId]) AS teamId,
        unnest(json_extract(entry, ['$.home', '$.away'])) AS written
    FROM entries
)
SELECT league, season, teamId, stat,
    count(*) AS games, avg(written::DOUBLE) AS mean, max(written::DOUBLE) AS highest
FROM sides
WHERE teamId IS NOT NULL AND stat IS NOT NULL
    AND (json_type(written) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(written ->> '$', '-?\d+(\.\d+)?'))
GROUP BY ALL
