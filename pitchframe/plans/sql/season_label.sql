-- The fm season ids with their labels and numbers of matches.
SELECT seasonId, season, count(*) AS matches FROM fm_records GROUP BY ALL
