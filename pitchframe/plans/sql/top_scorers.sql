-- The ten best scorers of each league season.
SELECT league, season,
    (row_number() OVER (PARTITION BY league, season ORDER BY goals DESC, matches, playerId))::INT
        AS rank,
    playerId, goals, shots, matches, goals / shots AS conversion
FROM player_season_stats WHERE goals > 0 QUALIFY rank <= 10
