-- The completed fm matches.
SELECT * FROM fm_schedule WHERE matchStatus IN ('FT', 'AET', 'Pen')
