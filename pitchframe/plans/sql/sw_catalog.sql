-- The first entry of each competition in the sw catalogue, with its canonical id if any.
WITH continents AS (
    SELECT unnest(items) AS a, generate_subscripts(items, 1) AS i
    FROM (
        SELECT doc -> '$.continents[*]' AS items
        FROM current_catalogs WHERE feed = 'sw' AND file_key = 'leagues.json'
    )
), countries AS (
    SELECT *, unnest(a -> '$.countries[*]') AS b,
        generate_subscripts(json_extract(a, '$.countries[*]'), 1) AS j
    FROM continents
), comps AS (
    SELECT *, unnest(b -> '$.comps[*]') AS c,
        generate_subscripts(json_extract(b, '$.comps[*]'), 1) AS k
    FROM countries
), firsts AS (
    SELECT a ->> 'id' AS continentId, a ->> 'name' AS continent,
        b ->> 'id' AS countryId, b ->> 'name' AS country,
        c ->> 'id' AS leagueId, c ->> 'url' AS url, c ->> 'name' AS sourceName
    FROM comps WHERE leagueId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY leagueId ORDER BY i, j, k) = 1
)
SELECT league, firsts.*
FROM firsts LEFT JOIN league_registry ON sw_name = sourceName AND country_name = country
