-- The fm matches of the followed teams.
SELECT * FROM fm_schedule
WHERE list_has_any(
    [homeTeam, awayTeam], ['Gridedavik Rovers', 'Sporting Cormivagate', 'Wynrimuminde_Works'])
