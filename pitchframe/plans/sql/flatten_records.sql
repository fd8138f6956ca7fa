-- The fm match records under dotted names.
SELECT fileKey, pageNo, position, matchId AS id, matchRound AS roundName,
    matchStatus AS "status.reason.short", utcTime AS "status.utcTime",
    scoreStr AS "status.scoreStr",
    homeTeam AS "home.name", homeTeamId AS "home.id", awayTeam AS "away.name",
    awayTeamId AS "away.id",
    pageUrl
FROM fm_records
