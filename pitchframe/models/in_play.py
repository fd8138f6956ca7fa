"""In-play probabilities of a home win, a draw and an away win."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, signum, sqrt

from pitchframe.functions.pitch import CARD, GOAL
from pitchframe.models.classifier import TEST_FROM, Classifier
from pitchframe.models.matches import PROBABILITY_COLUMNS, with_strength_differences
from pitchframe.runtime import materialize

IN_PLAY_INPUTS = ("periodId", "clock", "typeId", "teamId", "card")
MINUTES = 90

_OUTPUT_COLUMNS = ("matchId", "minute", "lead", "result")


def predict_win_probabilities(
    results: DataFrame, events: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict pHome, pDraw and pAway at the start of each minute for matches from `test_from` on.

    Only matches with events are included. Features are the minute, the goals and red cards so far
    (first two periods only), and both teams' form up to the previous day. `lead` is the home team's
    lead based on those goals. The model is trained on earlier matches; if there are none, the
    result is empty.
    """
    matches = materialize(
        with_strength_differences(results).join(
            _collect_goals_and_dismissals(events), "matchId"
        )
    )
    is_test = col("matchDate") >= test_from
    training = _explode_minutes(matches.where(~is_test))
    test = _explode_minutes(matches.where(is_test))
    if training.isEmpty():
        return test.limit(0).selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"double(NULL) AS {name}" for name in PROBABILITY_COLUMNS),
        )
    # Aggregate identical game states so the training set does not grow with the number of matches.
    binned = training.selectExpr(
        *("minute", "lead", "playerEdge", "rint(marginEdge * 10) / 10 AS marginEdge"),
        "instr('HDA', result) - 1 AS label",
    )
    examples = binned.groupBy(*binned.columns).agg(expr("count(*) AS weight"))
    model = Classifier.fit(
        materialize(examples), _build_features(), classes=3, penalty=1e-3
    )
    return model.predict(test, *PROBABILITY_COLUMNS).select(
        *_OUTPUT_COLUMNS, *PROBABILITY_COLUMNS
    )


def _collect_goals_and_dismissals(events: DataFrame) -> DataFrame:
    """Collect `goals` and `dismissals` as arrays of (teamId, clock) for each match with events."""
    conditions = {
        "goals": f"typeId = {GOAL}",
        "dismissals": f"typeId = {CARD} AND card = 'red'",
    }
    template = "collect_list(struct(teamId, clock)) FILTER (WHERE periodId IN (1, 2) AND {}) AS {}"
    aggregates = (
        expr(template.format(condition, name)) for name, condition in conditions.items()
    )
    return events.groupBy("matchId").agg(*aggregates)


def _explode_minutes(matches: DataFrame) -> DataFrame:
    def count_difference_sql(events_col: str) -> str:
        sign = "CASE m.teamId WHEN homeTeamId THEN 1 WHEN awayTeamId THEN -1 ELSE 0 END"
        return f"aggregate({events_col}, 0, (sum, m) -> sum + if(m.clock < 60 * minute, {sign}, 0))"

    return matches.selectExpr(
        "*", f"explode(sequence(0, {MINUTES - 1})) AS minute"
    ).selectExpr(
        *("matchId", "minute", "result", "marginEdge"),
        f"{count_difference_sql('goals')} AS lead",
        f"-{count_difference_sql('dismissals')} AS playerEdge",
    )


def _build_features() -> list[Column]:
    """Build the in-play features, scaled by the time remaining.

    The standard deviation of the remaining goals grows with the square root of the time left, so
    the lead is normalized by that factor. Team strength and a player advantage only apply over the
    remaining time. A draw requires a small lead in either direction, so the lead's magnitude is a
    feature as well as its sign.
    """
    time_scale = sqrt((MINUTES + 5 - col("minute")) / MINUTES)
    lead = least(greatest(col("lead"), lit(-4)), lit(4))
    lead_terms = [lead, F.abs(lead), signum(lead), F.abs(signum(lead))]
    advantage_terms = [lit(1), col("marginEdge"), col("playerEdge")]
    return [
        *lead_terms,
        *(term / time_scale for term in lead_terms),
        *(term * time_scale for term in advantage_terms),
    ]
