-- The fm scores as written and as read.
SELECT league, season, matchId, scoreStr, home, away FROM fm_records
