-- The season file and the detail file of each fm match.
SELECT league, season, matchId, fileKey,
    'matches/' || league || '_' || season || '_' || matchId || '.html' AS detailsKey
FROM fm_records
