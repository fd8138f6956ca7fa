-- The dotted path and JSON type of every value in every event. Lists are not entered.
WITH RECURSIVE nodes (fileKey, matchDate, path, node) AS (
    SELECT fileKey, matchDate, NULL::VARCHAR, e FROM event_documents WHERE json_type(e) = 'OBJECT'
    UNION ALL
    SELECT fileKey, matchDate, concat_ws('.', path, unnest(json_keys(node))), unnest(node -> '$.*')
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT fileKey, matchDate, path,
    CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS jsonType
FROM nodes WHERE json_type(node) != 'OBJECT'
