-- The entries of the fm catalogue, with their canonical id where there is one.
WITH sections AS (
    SELECT unnest(json_keys(doc)) AS section, unnest(doc -> '$.*') AS content
    FROM current_catalogs WHERE feed = 'fm' AND file_key = 'allLeagues.json'
), blocks AS (
    SELECT unnest(if(section = 'international', (content -> '$[*]')[:1], content -> '$[*]'))
        AS block
    FROM sections WHERE section NOT IN ('favourite', 'popular', 'userSettings')
), entries AS (
    SELECT block ->> 'ccode' AS leagueRegion, unnest(block -> '$.leagues[*]') AS entry FROM blocks
), named AS (
    SELECT *, leagueRegion || '-' || (entry ->> 'name') AS sourceName FROM entries
)
SELECT league, entry ->> 'id' AS leagueId, leagueRegion,
    'https://fm.example' || (entry ->> 'pageUrl') AS leagueUrl, sourceName
FROM named LEFT JOIN league_registry ON fm_name = sourceName AND country_code = leagueRegion
