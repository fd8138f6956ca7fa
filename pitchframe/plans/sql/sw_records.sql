-- The match records on the current pages of each sw season, with their lists located.
SELECT row_number() OVER () AS record_no, *,
    coalesce(info ->> '$.var', live ->> '$.var') AS varFlag,
    CASE WHEN json_type(live, '$.VAR') = 'ARRAY' THEN live -> '$.VAR[*]'
         WHEN json_type(info, '$.VAR') = 'ARRAY' THEN info -> '$.VAR[*]' END AS reviews,
    if(json_type(live, '$.matchDetailsExtra') = 'OBJECT', live, info) -> '$.matchDetailsExtra'
        AS extra
FROM sw_seasons
JOIN sw_landed_records ON is_current AND file_key = 'seasons/' || league || '_' || season || '.html'
