-- Fixtures and results under canonical team names.
SELECT league, leagueId, season, seasonId,
    coalesce(strftime(kickoff, '%Y-%m-%d '), '') || homeName || '-' || awayName AS "match",
    matchId, matchRound, kickoff AS matchDate, matchStatus,
    homeName AS homeTeam, homeTeamId, awayName AS awayTeam, awayTeamId,
    home AS scoreHomeFullTime, away AS scoreAwayFullTime, 'https://fm.example' || pageUrl AS url
FROM (
    SELECT fm_records.*, coalesce(h.team, homeTeam) AS homeName,
        coalesce(a.team, awayTeam) AS awayName
    FROM fm_records
    LEFT JOIN team_aliases AS h ON h.alias = homeTeam
    LEFT JOIN team_aliases AS a ON a.alias = awayTeam
)
