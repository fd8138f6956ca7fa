-- Each sw match's signs of video refereeing.
SELECT league, season, matchId, varFlag, len(reviews)::INT AS reviews, refAssVarId, matchVar
FROM sw_wide_records
