"""Expected goals (xG): the probability that a shot is scored, given its location and body part."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log1p

from pitchframe.analytics.play import filter_shots
from pitchframe.functions.pitch import goal_angle, goal_distance
from pitchframe.models.classifier import TEST_FROM, Classifier
from pitchframe.runtime import materialize

EXPECTED_GOAL_INPUTS = (
    "eventId",
    "matchDate",
    "typeId",
    "teamId",
    "x",
    "y",
    "bodyPart",
)


def predict_expected_goals(events: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Return `xg` and the actual `goal` for each shot with coordinates on or after `test_from`.

    The model is trained on earlier shots; the result is empty unless they include both goals and
    misses. Training shots are aggregated into bins of about one square metre, so the cost of
    fitting does not depend on the number of shots.
    """
    shots = materialize(
        filter_shots(events)
        .dropna(subset=["x", "y"])
        .selectExpr(
            "matchId",
            "eventId",
            "goal",
            "matchDate",
            "x",
            "y",
            "bodyPart <=> 'head' AS header",
        )
    )
    is_test = col("matchDate") >= test_from
    training = shots.where(~is_test)
    test = shots.where(is_test)
    if training.select("goal").distinct().count() < 2:
        return test.limit(0).selectExpr(
            "matchId", "eventId", "goal", "double(NULL) AS xg"
        )
    binned = training.selectExpr(
        "rint(x) AS x", "rint(y) AS y", "header", "int(goal) AS label"
    )
    examples = binned.groupBy(*binned.columns).agg(expr("count(*) AS weight"))
    model = Classifier.fit(examples, _build_features(), classes=2)
    return model.predict(test, "miss", "xg").select("matchId", "eventId", "goal", "xg")


def _build_features() -> list[Column]:
    distance = goal_distance("x", "y")
    is_header = expr("int(header)")
    return [
        distance,
        log1p(distance),
        goal_angle("x", "y"),
        is_header,
        is_header * distance,
    ]
