-- The periods of each sw record.
SELECT record_no, league, season, matchId, position,
    try_cast(period ->> '$.start' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS startTime,
    try_cast(period ->> '$.end' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS endTime,
    try_cast(period ->> '$.lengthMin' AS INT) AS lengthMin,
    try_cast(period ->> '$.lengthSec' AS INT) AS lengthSec
FROM (
    SELECT *, unnest(periods) AS period, generate_subscripts(periods, 1)::INT AS position
    FROM (SELECT *, details -> '$.period[*]' AS periods FROM sw_records)
)
