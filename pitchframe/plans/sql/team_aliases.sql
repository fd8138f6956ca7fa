-- Each alias with the last team that lists it.
SELECT alias, team
FROM (
    SELECT file_id, place, team, unnest(aliases ->> '$[*]') AS alias
    FROM (
        SELECT file_id, unnest(json_keys(doc)) AS team, unnest(doc -> '$.*') AS aliases,
            generate_subscripts(json_keys(doc), 1) AS place
        FROM (SELECT file_id, try_cast(body AS JSON) AS doc FROM alias_files)
    )
)
WHERE alias IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alias ORDER BY file_id DESC, place DESC) = 1
