"""Record linkage for matches, team names and clubs across the two feeds, which share no ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, row_number

from pitchframe.functions.matches import is_completed
from pitchframe.functions.values import utc_date
from pitchframe.operators.graph import connected_components, follow_pointers
from pitchframe.operators.joins import salted_join, with_group_aggregates
from pitchframe.operators.ordering import SkewSafeWindow
from pitchframe.operators.reshape import union_batches
from pitchframe.operators.similarity import find_similar_names
from pitchframe.runtime import materialize

FIXTURE_KEYS = ("league", "matchDate", "homeTeam", "awayTeam")


def union_feeds(fm_schedule: DataFrame, sw_matches: DataFrame) -> DataFrame:
    """Union both match tables into one schema, adding `feed` and `completed` columns.

    fm's matchDate is a timestamp, so it moves to `kickoff` and matchDate becomes its UTC date.
    """

    def with_feed_columns(matches: DataFrame, feed: str) -> DataFrame:
        completed = coalesce(is_completed("matchStatus", feed), lit(False))
        return matches.withColumns({"feed": lit(feed), "completed": completed})

    return union_batches(
        with_feed_columns(_with_match_date(fm_schedule), "fm"),
        with_feed_columns(sw_matches, "sw"),
    )


def link_fixtures(fm_schedule: DataFrame, sw_matches: DataFrame) -> DataFrame:
    """Return one row per fixture (league, date and team names) with each feed's id and a `status`.

    The status is fm_only, sw_only, ambiguous (a feed has several ids), score_conflict or linked.
    fm's score includes extra time, so it is compared with sw's total. Each feed is aggregated to
    one row per fixture first, so duplicate rows cannot cause join fan-out.
    """

    def aggregate_fixtures(
        matches: DataFrame, feed: str, score_suffix: str
    ) -> DataFrame:
        score_expr = f"scoreHome{score_suffix} || ':' || scoreAway{score_suffix}"
        return (
            matches.dropna(subset=["matchId", *FIXTURE_KEYS])
            .groupBy(*FIXTURE_KEYS)
            .agg(
                expr(f"min(matchId) AS {feed}MatchId"),
                expr(f"min(matchId) != max(matchId) AS {feed}Several"),
                expr(f"array(min({score_expr}), max({score_expr})) AS {feed}Scores"),
            )
        )

    status_expr = """CASE
        WHEN swMatchId IS NULL THEN 'fm_only'
        WHEN fmMatchId IS NULL THEN 'sw_only'
        WHEN fmSeveral OR swSeveral THEN 'ambiguous'
        WHEN array_min(fmScores || swScores) != array_max(fmScores || swScores)
            THEN 'score_conflict'
        ELSE 'linked' END"""
    fm = aggregate_fixtures(_with_match_date(fm_schedule), "fm", "FullTime")
    sw = aggregate_fixtures(sw_matches, "sw", "Total")
    return fm.join(sw, list(FIXTURE_KEYS), "full").selectExpr(
        *FIXTURE_KEYS, "fmMatchId", "swMatchId", f"{status_expr} AS status"
    )


def link_date_shifted_fixtures(links: DataFrame, max_days: int = 3) -> DataFrame:
    """Link unmatched `link_fixtures` rows whose keys differ only in date, by up to `max_days`.

    Only mutually nearest pairs are kept, with ties broken by the earlier date. Each fm fixture is
    exploded into candidate dates for an equi-join, so fan-out is bounded by the number of dates.
    """
    join_keys = ["league", "homeTeam", "awayTeam"]
    unlinked = materialize(links.where("status IN ('fm_only', 'sw_only')"))
    fm, sw = (
        unlinked.where(f"status = '{feed}_only'").selectExpr(
            *join_keys, f"{feed}MatchId", f"matchDate AS {feed}Date"
        )
        for feed in ("fm", "sw")
    )
    candidate_dates = expr(
        f"explode(sequence(fmDate - {max_days}, fmDate + {max_days}))"
    )
    pairs = fm.withColumn("swDate", candidate_dates).join(sw, [*join_keys, "swDate"])
    date_diff = datediff("swDate", "fmDate")

    def is_nearest(date_col: str, candidate_date_col: str) -> Column:
        window = Window.partitionBy(*join_keys, date_col).orderBy(
            F.abs(date_diff), candidate_date_col
        )
        return row_number().over(window) == 1

    is_mutual_nearest = is_nearest("fmDate", "swDate") & is_nearest("swDate", "fmDate")
    return (
        pairs.withColumn("mutual", is_mutual_nearest)
        .where("mutual")
        .select(
            *join_keys,
            "fmMatchId",
            "swMatchId",
            "fmDate",
            "swDate",
            date_diff.alias("daysApart"),
        )
    )


def suggest_aliases(links: DataFrame) -> DataFrame:
    """Suggest aliases from fm and sw teams that played the same opponent on the same side and date.

    `support` counts those fixtures, and `rank` orders the suggestions for each fm name.
    """
    unpivot_expr = """stack(2, 'home', homeTeam, awayTeam, 'away', awayTeam, homeTeam)
        AS (side, known, other)"""
    unlinked = materialize(
        links.where("status IN ('fm_only', 'sw_only')").selectExpr(
            "status", "league", "matchDate", unpivot_expr
        )
    )
    join_keys = ["league", "matchDate", "side", "known"]
    fm, sw = (
        unlinked.where(f"status = '{feed}_only'").selectExpr(
            *join_keys, f"other AS {feed}Name"
        )
        for feed in ("fm", "sw")
    )
    candidates = (
        salted_join(fm, sw, join_keys)
        .groupBy("fmName", "swName")
        .agg(expr("count(*) AS support"), expr("-count(*) AS doubt"))
    )
    rank_window = SkewSafeWindow.of(candidates, ["fmName"], ["doubt", "swName"])
    ranked = rank_window.with_running_counts(rank=lit(True)).frame()
    return ranked.selectExpr("fmName", "swName", "support", "int(rank) AS rank")


def get_team_listings(fm_schedule: DataFrame, sw_matches: DataFrame) -> DataFrame:
    """Return the distinct (feed, league, teamId, name) rows across all home and away teams."""
    unpivot_expr = (
        "stack(2, homeTeamId, homeTeam, awayTeamId, awayTeam) AS (teamId, name)"
    )
    fm, sw = (
        matches.selectExpr(f"'{feed}' AS feed", "league", unpivot_expr).distinct()
        for feed, matches in (("fm", fm_schedule), ("sw", sw_matches))
    )
    return fm.union(sw)


def find_similar_team_names(listings: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Fuzzy-match each league's fm-only names from `get_team_listings` against its sw names."""
    names = listings.groupBy("league", "name").agg(expr("every(feed = 'fm') AS isLeft"))
    pairs = find_similar_names(materialize(names), "league", threshold)
    return pairs.toDF("league", "fmName", "swName", "similarity")


def resolve_club_identities(listings: DataFrame) -> DataFrame:
    """Cluster `get_team_listings` ids into clubs by transitively linking ids that share a name.

    The cluster id is its minimum `feed:teamId`. Each id is linked to the minimum id for each of its
    names, so a widely shared name adds one edge per id rather than one per pair.
    """
    listings_with_id = listings.where("teamId IS NOT NULL").drop("league")
    nodes = materialize(listings_with_id).withColumn(
        "node", expr("feed || ':' || teamId")
    )
    edges = with_group_aggregates(
        nodes.where("name != ''"), ["name"], expr("min(node) AS least")
    )
    components = connected_components(edges.select("node", "least"))
    clubs = with_group_aggregates(components, ["component"], expr("count(*) AS count"))
    members = nodes.select("feed", "teamId", "node").distinct()
    return members.join(clubs, "node", "left").selectExpr(
        "feed",
        "teamId",
        "coalesce(component, node) AS clusterId",
        "coalesce(count, 1) AS members",
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its `finalTeam`, counting `hops`, or flag it `cyclic`."""
    aliases = materialize(aliases.select("alias", "team"))
    resolved = follow_pointers(aliases).toDF("alias", "finalTeam", "hops")
    return aliases.join(resolved, "alias").selectExpr(
        "alias", "team", "finalTeam", "int(hops) AS hops", "hops IS NULL AS cyclic"
    )


def _with_match_date(fm_schedule: DataFrame) -> DataFrame:
    date_columns = {"kickoff": col("matchDate"), "matchDate": utc_date("matchDate")}
    return fm_schedule.withColumns(date_columns)
