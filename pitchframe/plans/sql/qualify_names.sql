-- The links to each fm match and its season.
SELECT league, season, matchId, seasonUrl, pageUrl, 'https://fm.example' || pageUrl AS url
FROM fm_records
