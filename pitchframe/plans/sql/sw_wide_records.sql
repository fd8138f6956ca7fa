-- The wide columns of each sw record, followed by where it came from and its signs of video review.
WITH officials AS (
    SELECT record_no, map(list(role), list([officialId, firstName, lastName])) AS o
    FROM sw_record_officials GROUP BY record_no
), periods AS (
    SELECT record_no, list(struct_pack(startTime, endTime, lengthMin, lengthSec) ORDER BY position)
        AS p
    FROM sw_record_periods GROUP BY record_no
)
SELECT league, leagueId, info ->> '$.competition.competitionFormat' AS leagueFormat,
    info ->> '$.description' AS "match", matchId, matchStatus, matchDate,
    info ->> '$.time' AS matchTime, info ->> '$.week' AS matchRound,
    details ->> '$.winner' AS matchWinner,
    varFlag IS NOT NULL OR reviews IS NOT NULL OR o['refAssVar'][1] IS NOT NULL AS matchVar,
    try_cast(extra ->> '$.attendance' AS INT) AS matchAttendance,
    try_cast(info ->> '$.numberOfPeriods' AS INT) AS matchPeriods,
    try_cast(info ->> '$.periodLength' AS INT) AS matchPeriodLength,
    try_cast(details ->> '$.matchLengthMin' AS INT) AS matchLengthMin,
    try_cast(details ->> '$.matchLengthSec' AS INT) AS matchLengthSec,
    p[1].startTime AS matchPeriod1StartTime, p[1].endTime AS matchPeriod1EndTime,
    p[1].lengthMin AS matchPeriod1LengthMin, p[1].lengthSec AS matchPeriod1LengthSec,
    p[2].startTime AS matchPeriod2StartTime, p[2].endTime AS matchPeriod2EndTime,
    p[2].lengthMin AS matchPeriod2LengthMin, p[2].lengthSec AS matchPeriod2LengthSec,
    season, seasonId,
    try_cast(replace(info ->> '$.tournamentCalendar.startDate', 'Z', '') AS DATE)
        AS seasonStartDate,
    try_cast(replace(info ->> '$.tournamentCalendar.endDate', 'Z', '') AS DATE) AS seasonEndDate,
    info ->> '$.stage.name' AS stage, info ->> '$.stage.id' AS stageId,
    info ->> '$.stage.formatId' AS stageFormatId,
    try_cast(replace(info ->> '$.stage.startDate', 'Z', '') AS DATE) AS stageStartDate,
    try_cast(replace(info ->> '$.stage.endDate', 'Z', '') AS DATE) AS stageEndDate,
    info ->> '$.series.name' AS stageGroup,
    info ->> '$.venue.longName' AS venue, info ->> '$.venue.id' AS venueId,
    info ->> '$.venue.shortName' AS venueShortName, info ->> '$.venue.neutral' AS venueNeutral,
    info ->> '$.contestant[0].name' AS homeTeam, homeTeamId,
    info ->> '$.contestant[0].shortName' AS homeTeamShort,
    info ->> '$.contestant[0].officialName' AS homeTeamOfficial,
    info ->> '$.contestant[0].code' AS homeTeamCode,
    info ->> '$.contestant[0].country.name' AS homeTeamCountryName,
    info ->> '$.contestant[1].name' AS awayTeam, awayTeamId,
    info ->> '$.contestant[1].shortName' AS awayTeamShort,
    info ->> '$.contestant[1].officialName' AS awayTeamOfficial,
    info ->> '$.contestant[1].code' AS awayTeamCode,
    info ->> '$.contestant[1].country.name' AS awayTeamCountryName,
    try_cast(details ->> '$.scores.ft.home' AS INT) AS scoreHomeFullTime,
    try_cast(details ->> '$.scores.ft.away' AS INT) AS scoreAwayFullTime,
    try_cast(details ->> '$.scores.ht.home' AS INT) AS scoreHomeHalfTime,
    try_cast(details ->> '$.scores.ht.away' AS INT) AS scoreAwayHalfTime,
    try_cast(details ->> '$.scores.total.home' AS INT) AS scoreHomeTotal,
    try_cast(details ->> '$.scores.total.away' AS INT) AS scoreAwayTotal,
    details ->> '$.relatedMatchId' AS matchRelatedMatchId, details ->> '$.leg' AS matchLeg,
    try_cast(info ->> '$.overtimeLength' AS INT) AS matchOvertimeLength,
    p[3].startTime AS matchPeriod3StartTime, p[3].endTime AS matchPeriod3EndTime,
    p[3].lengthMin AS matchPeriod3LengthMin, p[3].lengthSec AS matchPeriod3LengthSec,
    p[4].startTime AS matchPeriod4StartTime, p[4].endTime AS matchPeriod4EndTime,
    p[4].lengthMin AS matchPeriod4LengthMin, p[4].lengthSec AS matchPeriod4LengthSec,
    details ->> '$.aggregateWinnerId' AS matchAggregateWinnerId,
    try_cast(details ->> '$.scores.aggregate.home' AS INT) AS scoreHomeAggregate,
    try_cast(details ->> '$.scores.aggregate.away' AS INT) AS scoreAwayAggregate,
    try_cast(details ->> '$.scores.et.home' AS INT) AS scoreHomeExtraTime,
    try_cast(details ->> '$.scores.et.away' AS INT) AS scoreAwayExtraTime,
    try_cast(details ->> '$.scores.pen.home' AS INT) AS scoreHomePenalty,
    try_cast(details ->> '$.scores.pen.away' AS INT) AS scoreAwayPenalty,
    o['refMain'][1] AS refMainId, o['refMain'][2] AS refMainFirstName,
    o['refMain'][3] AS refMainLastName,
    o['refAss1'][1] AS refAss1Id, o['refAss1'][2] AS refAss1FirstName,
    o['refAss1'][3] AS refAss1LastName,
    o['refAss2'][1] AS refAss2Id, o['refAss2'][2] AS refAss2FirstName,
    o['refAss2'][3] AS refAss2LastName,
    o['refFourth'][1] AS refFourthId, o['refFourth'][2] AS refFourthFirstName,
    o['refFourth'][3] AS refFourthLastName,
    o['refVar'][1] AS refVarId, o['refVar'][2] AS refVarFirstName,
    o['refVar'][3] AS refVarLastName,
    o['refAssVar'][1] AS refAssVarId, o['refAssVar'][2] AS refAssVarFirstName,
    o['refAssVar'][3] AS refAssVarLastName,
    url, (fetched_at, landing_id, place) AS origin, varFlag, reviews
FROM sw_records LEFT JOIN officials USING (record_no) LEFT JOIN periods USING (record_no)
