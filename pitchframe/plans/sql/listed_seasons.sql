-- The seasons in the current landing of each league file.
SELECT * FROM (
    SELECT feed, file_key, unnest(try_cast(body AS JSON) ->> '$.allAvailableSeasons[*]') AS listed
    FROM (
        SELECT * FROM league_files
        QUALIFY row_number() OVER (
            PARTITION BY feed, file_key ORDER BY fetched_at DESC, landing_id DESC) = 1
    )
)
WHERE listed IS NOT NULL
