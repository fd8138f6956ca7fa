-- Each match as each landing lists it last.
SELECT * FROM sw_landed_records
WHERE matchId IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY matchId, landing_id)
