-- The completed games of the followed teams.
SELECT league, season, "match", matchId, matchDate, homeTeam, awayTeam, details
FROM fm_detailed_matches
WHERE list_has_any(
    [homeTeam, awayTeam], ['Gridedavik Rovers', 'Sporting Cormivagate', 'Wynrimuminde_Works'])
