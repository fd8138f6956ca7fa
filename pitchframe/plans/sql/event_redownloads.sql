-- The latest event file of each result without a log that agrees with its score.
SELECT matchId, f.league, fileKey, fetchedAt,
    if(agrees IS NULL, 'no_events', 'goals_differ') AS reason
FROM parse_event_key AS f
SEMI JOIN select_leagues USING (fileKey)
SEMI JOIN match_results USING (matchId)
LEFT JOIN goal_reconciliation USING (matchId)
WHERE agrees IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY fetchedAt DESC, fileKey DESC) = 1
