"""Action valuation from changes in scoring and conceding probability, after Decroos et al. (2019).

A *state* is the latest action and the ball's location, from the acting team's perspective. A single
model estimates, for each state, the probability that this team scores or concedes the next goal
within a short horizon. An action's value is the increase in scoring probability plus the decrease
in conceding probability.

Logs may contain only key events, so an action that does not closely follow another starts from the
`open` state: possession at that location, with no information about the preceding play.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    lag,
    last,
    lit,
    struct,
)

from pitchframe.analytics.play import match_event_window
from pitchframe.functions.pitch import (
    ACTIONS,
    FOUL,
    GOAL,
    MISS,
    PASS,
    SHOTS,
    SUCCESS,
    TACKLE,
    goal_angle,
    goal_distance,
)
from pitchframe.models.classifier import TEST_FROM, Classifier
from pitchframe.operators.ordering import number_rows
from pitchframe.runtime import materialize

ACTION_INPUTS = (
    *("eventId", "matchDate", "seq", "periodId", "clock", "typeId", "outcome"),
    *("teamId", "playerId", "x", "y", "endX", "endY"),
)

HORIZON_SECONDS = 60
MAX_ACTION_GAP_SECONDS = 15

_STATE_KINDS = ("open", "pass", "lost pass", "tackle", "lost tackle", "foul", "miss")
_OUTCOME_CLASSES = ("neither", "scores", "concedes")

# Locations are snapped to a grid with this step, which caps the number of states at about 20,000.
_GRID = 2


def build_action_states(events: DataFrame) -> DataFrame:
    """Return the `before` and `after` states and outcome `label` of each action with coordinates.

    The label indexes `_OUTCOME_CLASSES`. `turned` is true when `before` is from the opposing team's
    perspective, and `opens` is true when `before` is an open state.
    """
    kind_sql = f"""CASE typeId
        WHEN {PASS} THEN if(outcome = {SUCCESS}, 'pass', 'lost pass')
        WHEN {TACKLE} THEN if(outcome = {SUCCESS}, 'tackle', 'lost tackle')
        WHEN {FOUL} THEN 'foul' WHEN {MISS} THEN 'miss' ELSE 'goal' END"""
    actions = (
        events.where(f"typeId IN {ACTIONS}")
        .dropna(subset=["teamId", "periodId", "clock"])
        .withColumn(
            "after", expr(_state(kind_sql, "coalesce(endX, x)", "coalesce(endY, y)"))
        )
    )
    reverse_window = Window.partitionBy("matchId").orderBy(desc("seq"))
    goal = expr(f"if(typeId = {GOAL}, struct(teamId, periodId, clock), NULL)")
    previous = lag(struct("teamId", "periodId", "clock", "after")).over(
        match_event_window()
    )
    actions_with_context = (
        actions.withColumn("goal", last(goal, ignorenulls=True).over(reverse_window))
        .dropna(subset=["x", "y"])
        .withColumn("previous", previous)
    )
    follows_previous = f"""previous.periodId = periodId AND previous.after.kind != 'goal'
        AND clock - previous.clock <= {MAX_ACTION_GAP_SECONDS}"""
    goal_in_horizon = (
        f"goal.periodId = periodId AND goal.clock - clock <= {HORIZON_SECONDS}"
    )
    open_state = _state("'open'", "x", "y")
    return actions_with_context.selectExpr(
        *("matchId", "eventId", "matchDate", "playerId", "typeId", "after"),
        f"if({follows_previous}, previous.after, {open_state}) AS before",
        f"({follows_previous} AND previous.teamId != teamId) IS TRUE AS turned",
        f"({follows_previous}) IS NOT TRUE AS opens",
        f"if({goal_in_horizon}, if(goal.teamId = teamId, 1, 2), 0) AS label",
    )


def predict_state_probabilities(
    states: DataFrame, train_before: date | None = None
) -> DataFrame:
    """Predict the `neither`, `scores` and `concedes` probabilities of every observed `state`.

    The model is trained on matches before `train_before`, or on all matches if it is None.
    """
    is_training = lit(True) if train_before is None else col("matchDate") < train_before
    counts = (
        _build_examples(states)
        .groupBy("state", "label")
        .agg(count_if(is_training).alias("weight"))
    )
    counts = materialize(counts)
    training = counts.where("weight > 0 AND state.kind != 'goal'")
    model = Classifier.fit(training, _build_features(), classes=len(_OUTCOME_CLASSES))
    return model.predict(
        counts.select("state").distinct(), *_OUTCOME_CLASSES
    ).selectExpr(
        "state",
        *(
            f"if(state.kind = 'goal', {int(name == 'scores')}, {name}) AS {name}"
            for name in _OUTCOME_CLASSES
        ),
    )


def value_actions(events: DataFrame, train_before: date | None = None) -> DataFrame:
    """Compute each action's offensiveValue, defensiveValue and their sum `value`, in goals."""
    states = materialize(build_action_states(events))
    probabilities = materialize(predict_state_probabilities(states, train_before))
    for state_col in ("before", "after"):
        # Small enough to broadcast: at most one row per state kind and grid point.
        lookup = probabilities.selectExpr(
            f"state AS {state_col}", f"struct(scores, concedes) AS {state_col}It"
        )
        states = states.join(broadcast(lookup), state_col)
    return states.selectExpr(
        *("matchId", "eventId", "playerId", "typeId"),
        "afterIt.scores - if(turned, beforeIt.concedes, beforeIt.scores) AS offensiveValue",
        "if(turned, beforeIt.scores, beforeIt.concedes) - afterIt.concedes AS defensiveValue",
    ).withColumn("value", expr("offensiveValue + defensiveValue"))


def rank_players(action_values: DataFrame) -> DataFrame:
    """Rank players by total action value, with offensive, defensive and per-type subtotals."""
    action_types = {
        "pass": f"({PASS})",
        "tackle": f"({TACKLE})",
        "foul": f"({FOUL})",
        "shot": SHOTS,
    }
    totals = (
        action_values.where("playerId IS NOT NULL")
        .groupBy("playerId")
        .agg(
            expr("count(*) AS actions"),
            expr("sum(value) AS valueAdded"),
            expr("avg(value) AS valuePerAction"),
            expr("sum(offensiveValue) AS offensiveValue"),
            expr("sum(defensiveValue) AS defensiveValue"),
            *(
                expr(f"sum(if(typeId IN {type_ids}, value, 0)) AS {name}Value")
                for name, type_ids in action_types.items()
            ),
        )
    )
    ranked = number_rows(
        totals.withColumn("cost", expr("-valueAdded")), ["cost", "playerId"]
    )
    return ranked.withColumnRenamed("position", "rank").drop("cost")


def evaluate_on_holdout(events: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Train on matches before `test_from` and evaluate on those on or after it.

    Returns the predicted and observed scoring and conceding rates and the log loss per state kind.
    """
    states = materialize(build_action_states(events))
    # Small enough to broadcast: at most one row per state kind and grid point.
    probabilities = broadcast(predict_state_probabilities(states, test_from))
    holdout = _build_examples(states).where(
        (col("matchDate") >= test_from) & expr("state.kind != 'goal'")
    )
    return (
        holdout.join(probabilities, "state")
        .groupBy("state.kind")
        .agg(
            expr("count(*) AS states"),
            expr("avg(scores) AS predictedScoring"),
            expr("avg(int(label = 1)) AS observedScoring"),
            expr("avg(concedes) AS predictedConceding"),
            expr("avg(int(label = 2)) AS observedConceding"),
            expr(f"-avg(ln(array({', '.join(_OUTCOME_CLASSES)})[label])) AS logLoss"),
        )
    )


def _state(kind: str, x: str, y: str) -> str:
    grid_x, grid_y = (f"int(rint({axis} / {_GRID})) * {_GRID}" for axis in (x, y))
    return f"named_struct('kind', {kind}, 'x', {grid_x}, 'y', {grid_y})"


def _build_examples(states: DataFrame) -> DataFrame:
    """Return one row per state occurrence. A non-open `before` is covered by an earlier `after`."""
    explode_sql = "explode(if(opens, array(before, after), array(after))) AS state"
    return states.selectExpr("matchDate", "label", explode_sql)


def _build_features() -> list[Column]:
    location_terms = [
        lit(1),
        goal_distance("state.x", "state.y"),
        goal_angle("state.x", "state.y"),
    ]
    return [
        expr(f"int(state.kind = '{kind}')") * term
        for kind in _STATE_KINDS
        for term in location_terms
    ]
