"""Referee and video review (VAR) statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pitchframe.functions.pitch import event_count_aggs
from pitchframe.operators.matches import REVIEW_FIELDS, filter_completed_matches
from pitchframe.operators.reshape import conform_columns

DISCIPLINE_INPUTS = ("typeId", "card")
REVIEWED_EVENT_INPUTS = ("eventId", "clock", "typeId", "playerId", "x", "y")


def compute_referee_stats(results: DataFrame, events: DataFrame) -> DataFrame:
    """Count matches and home wins per main referee, plus fouls and cards where event logs exist.

    `results` must include refMainId, and `events` must include `DISCIPLINE_INPUTS`.
    """
    count_columns = ("fouls", "cards", "redCards")
    discipline = events.groupBy("matchId").agg(*event_count_aggs(*count_columns))
    return (
        results.where("refMainId IS NOT NULL")
        .join(discipline, "matchId", "left")
        .groupBy(expr("refMainId AS refereeId"))
        .agg(
            expr("count(*) AS matches"),
            expr("count_if(result = 'H') AS homeWins"),
            expr("count(cards) AS loggedMatches"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
            expr("avg(cards) AS cardsPerMatch"),
        )
    )


def compute_review_rates(matches: DataFrame) -> DataFrame:
    """Compute review and overturn rates for completed VAR matches, per league and season.

    `matches` must include matchStatus, matchVar and reviews. Duplicate reviews count once.
    """
    match_keys = ["league", "season", "matchId"]
    var_matches = filter_completed_matches(matches, "sw").where(
        "matchVar AND matchId IS NOT NULL"
    )
    exploded = var_matches.selectExpr(
        *match_keys, "posexplode_outer(reviews) AS (place, record)"
    ).selectExpr(*match_keys, "place IS NOT NULL AS isReview", "record")
    per_match = (
        conform_columns(exploded, REVIEW_FIELDS)
        .distinct()
        .groupBy(*match_keys)
        .agg(
            expr("count_if(isReview) AS reviews"),
            expr("count_if(decision = 'Overturned') AS overturned"),
            expr("count(decision) AS decided"),
        )
    )
    return per_match.groupBy("league", "season").agg(
        expr("count(*) AS varMatches"),
        expr("count_if(reviews > 0) AS reviewedMatches"),
        expr("sum(reviews) AS reviews"),
        expr("sum(overturned) AS overturned"),
        expr("avg(reviews) AS reviewsPerMatch"),
        expr("try_divide(sum(overturned), sum(decided)) AS overturnRate"),
    )


def get_linked_reviews(reviews: DataFrame) -> DataFrame:
    """Return the distinct reviews that have a review event id or a reviewed event id."""
    return (
        reviews.where("matchId IS NOT NULL")
        .selectExpr(
            "matchId",
            "optaEventId AS reviewEventId",
            "optaEventUnderReviewId AS reviewedEventId",
            *("type", "decision"),
        )
        .dropna(how="all", subset=["reviewEventId", "reviewedEventId"])
        .distinct()
    )


def with_reviewed_events(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich `get_linked_reviews` output with the reviewed event and the review delay in seconds.

    Both of a review's events are looked up in a single join, so the event log is scanned once.
    """
    lookups = reviews.selectExpr(
        "*",
        "stack(2, true, reviewedEventId, false, reviewEventId) AS (examined, eventId)",
    )
    joined = lookups.join(
        events.withColumn("logged", lit(True)), ["matchId", "eventId"], "left"
    )
    event_columns = ("typeId", "playerId", "x", "y")
    return joined.groupBy(*reviews.columns).agg(
        expr("count_if(examined AND logged) > 0 AS found"),
        *(
            expr(f"max({name}) FILTER (WHERE examined) AS {name}")
            for name in event_columns
        ),
        expr(
            "max(clock) FILTER (WHERE NOT examined) - max(clock) FILTER (WHERE examined) "
            "AS delaySeconds"
        ),
    )
