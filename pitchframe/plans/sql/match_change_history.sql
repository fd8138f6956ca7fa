-- The sightings at which a match's date, status or score changed.
SELECT matchId, (row_number() OVER seen)::INT AS version, matchDate, matchStatus,
    scoreHomeFullTime, scoreAwayFullTime, fetched_at AS validFrom,
    lead(fetched_at) OVER seen AS validTo
FROM (
    SELECT *, struct_pack(matchDate, matchStatus, scoreHomeFullTime, scoreAwayFullTime) AS state
    FROM match_sightings
    QUALIFY state IS DISTINCT
    FROM lag(state) OVER (PARTITION BY matchId ORDER BY fetched_at, landing_id)
)
WINDOW seen AS (PARTITION BY matchId ORDER BY fetched_at, landing_id)
