-- The fm team names before and after alias replacement.
SELECT league, season, matchId, r.homeTeam AS listedHome, r.awayTeam AS listedAway,
    coalesce((SELECT team FROM team_aliases WHERE alias = r.homeTeam), r.homeTeam) AS homeTeam,
    coalesce((SELECT team FROM team_aliases WHERE alias = r.awayTeam), r.awayTeam) AS awayTeam
FROM fm_records AS r
