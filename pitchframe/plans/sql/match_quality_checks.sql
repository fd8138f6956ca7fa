-- How many sw matches of each league season break each rule.
WITH verdicts AS (
    SELECT league, season, count(*) OVER (PARTITION BY league, season) AS checked,
        matchId IS NULL AS no_id,
        count(matchId) OVER (PARTITION BY matchId) > 1 AS repeated_id,
        matchDate IS NULL AS no_date,
        coalesce(homeTeamId = awayTeamId, true) AS bad_teams,
        matchStatus = 'Played' AND (scoreHomeFullTime IS NULL OR scoreAwayFullTime IS NULL)
            AS no_score,
        scoreHomeHalfTime > scoreHomeFullTime OR scoreAwayHalfTime > scoreAwayFullTime
            AS half_time_above_full_time,
        (scoreHomeTotal > scoreAwayTotal AND matchWinner != 'home')
            OR (scoreHomeTotal < scoreAwayTotal AND matchWinner != 'away') AS wrong_winner,
        matchAttendance < 0 AS negative_attendance
    FROM sw_matches
)
SELECT league, season, rule, count(*) AS violations, checked
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (league, season, checked)) INTO NAME rule VALUE broken)
WHERE broken GROUP BY ALL
