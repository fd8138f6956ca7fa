-- The current landing of each catalogue, parsed.
SELECT feed, file_key, try_cast(body AS JSON) AS doc
FROM catalog_files
QUALIFY row_number() OVER (PARTITION BY feed, file_key ORDER BY fetched_at DESC,
    landing_id DESC) = 1
