-- Name pairs from unlinked fixtures that share their league, date and one side.
SELECT fmName, swName, count(*) AS support,
    (row_number() OVER (PARTITION BY fmName ORDER BY count(*) DESC, swName))::INT AS rank
FROM (
    SELECT if(f.homeTeam = s.homeTeam, f.awayTeam, f.homeTeam) AS fmName,
        if(f.homeTeam = s.homeTeam, s.awayTeam, s.homeTeam) AS swName
    FROM cross_feed_match_links AS f JOIN cross_feed_match_links AS s USING (league, matchDate)
    WHERE f.status = 'fm_only' AND s.status = 'sw_only'
        AND (f.homeTeam = s.homeTeam OR f.awayTeam = s.awayTeam)
)
GROUP BY fmName, swName
