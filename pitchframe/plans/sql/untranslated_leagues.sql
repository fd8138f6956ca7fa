-- Catalogue entries without a registry league, and the reverse.
WITH entries AS (
    SELECT 'fm' AS feed, league, leagueId, sourceName, leagueRegion AS country FROM fm_catalog
    UNION ALL
    SELECT 'sw', league, leagueId, sourceName, country FROM sw_catalog
)
SELECT feed, 'not_in_registry' AS problem, league, leagueId, sourceName, country
FROM entries WHERE league IS NULL
UNION
SELECT feed, 'not_in_catalog', league, NULL, sourceName, if(feed = 'fm', countryCode, countryName)
FROM available_leagues ANTI JOIN entries USING (feed, league)
WHERE feed IN ('fm', 'sw')
