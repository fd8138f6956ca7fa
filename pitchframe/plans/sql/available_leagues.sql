-- Each league with the name that each feed has for it.
SELECT league, feed, sourceName,
    country_name AS countryName, country_code AS countryCode, events_from AS eventsFrom
FROM (
    SELECT *, unnest(['fm', 'sw', 'fb']) AS feed, unnest([fm_name, sw_name, fb_name]) AS sourceName
    FROM league_registry
)
WHERE sourceName IS NOT NULL
