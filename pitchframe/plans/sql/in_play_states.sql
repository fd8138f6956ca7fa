-- The home team's lead at the start of each minute of each result with events.
SELECT matchId, matchDate, "minute"::INT AS "minute",
    (len(list_filter(goals, lambda g: g.clock < 60 * "minute" AND g.teamId = homeTeamId))
        - len(list_filter(goals, lambda g: g.clock < 60 * "minute" AND g.teamId = awayTeamId))
    )::INT AS "lead",
    result
FROM (SELECT *, unnest(range(90)) AS "minute" FROM match_results)
JOIN (
    SELECT matchId, coalesce(
        list({'teamId': teamId, 'clock': clock}) FILTER (typeId = 5 AND periodId IN (1, 2)), []
    ) AS goals
    FROM clean_events_of_all_files GROUP BY matchId
) USING (matchId)
