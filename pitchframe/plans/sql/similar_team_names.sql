-- Unmatched fm names against all sw names of their league, by shared trigrams.
WITH names AS (
    SELECT league, name, bool_or(feed = 'sw') AS in_sw,
        lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM team_names WHERE name IS NOT NULL GROUP BY league, name
), sets AS (
    SELECT *, list_distinct([substr(plain, i, 3) FOR i IN range(1, len(plain) - 1)]) AS grams
    FROM names WHERE len(plain) >= 3
)
SELECT league, f.name AS fmName, s.name AS swName,
    len(list_intersect(f.grams, s.grams)) / len(list_distinct(f.grams || s.grams)) AS similarity
FROM sets AS f JOIN sets AS s USING (league)
WHERE NOT f.in_sw AND s.in_sw AND similarity >= 0.7
