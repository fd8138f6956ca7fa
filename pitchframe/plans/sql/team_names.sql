-- The distinct ids and names under which each feed lists teams in each league.
SELECT DISTINCT * FROM (
    SELECT feed, league, unnest([homeTeamId, awayTeamId]) AS teamId,
        unnest([homeTeam, awayTeam]) AS name
    FROM (
        SELECT 'fm' AS feed, * FROM fm_schedule
        UNION ALL SELECT 'sw', * FROM sw_matches_core
    )
)
