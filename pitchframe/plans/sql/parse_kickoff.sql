-- The fm kick-offs as written and as read.
SELECT league, season, matchId, utcTime, kickoff FROM fm_records
