-- Each match's latest sighting, with the span and number of all its sightings.
SELECT matchId, file_key AS fileKey, matchDate, matchStatus, homeTeamId, awayTeamId,
    scoreHomeFullTime, scoreAwayFullTime, min(fetched_at) OVER same AS firstSeen,
    max(fetched_at) OVER same AS lastSeen, count(*) OVER same AS landings
FROM match_sightings
WINDOW same AS (PARTITION BY matchId)
QUALIFY row_number() OVER (same ORDER BY fetched_at DESC, landing_id DESC) = 1
