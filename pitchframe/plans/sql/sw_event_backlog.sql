-- The missing event files from each league's mark on, in fetch order.
SELECT row_number() OVER (ORDER BY league, season, matchDate, matchTime, "match", matchId)
    AS position,
    * EXCLUDE (behindMark)
FROM sw_event_backfill WHERE NOT behindMark
