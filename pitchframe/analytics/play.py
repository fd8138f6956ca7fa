"""Pass, possession, shot and zone metrics computed from the cleaned event log.

Each `*_INPUTS` constant lists the event columns required by the function that follows it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from pitchframe.functions.pitch import (
    GOAL,
    MISS,
    PASS,
    SHOTS,
    SUCCESS,
    TACKLE,
    ZONES_X,
    ZONES_Y,
    goal_distance,
    distance_metres,
    event_count_aggs,
    zone_x,
    zone_y,
)
from pitchframe.operators.sequences import frequent_subsequences
from pitchframe.runtime import materialize

_PASS_COORDINATES = ("x", "y", "endX", "endY")


def match_event_window() -> WindowSpec:
    """Return a window partitioned by match and ordered by event sequence."""
    return Window.partitionBy("matchId").orderBy("seq")


TEAM_TOTAL_INPUTS = ("league", "matchDate", "teamId", "typeId", "outcome")


def compute_team_totals(events: DataFrame) -> DataFrame:
    """Compute event counts, pass accuracy and pass share per match and team."""
    team_counts = (
        events.where("teamId IS NOT NULL")
        .groupBy("matchId", "teamId", "league", "matchDate")
        .agg(
            *event_count_aggs(
                "passes",
                "completedPasses",
                "tackles",
                "fouls",
                "shots",
                "goals",
                "cards",
            )
        )
    )
    return team_counts.selectExpr(
        "*",
        "try_divide(completedPasses, passes) AS passAccuracy",
        "try_divide(passes, sum(passes) OVER (PARTITION BY matchId)) AS passShare",
    )


POSSESSION_INPUTS = ("seq", "periodId", "clock", "typeId", "teamId")


def sessionize_possessions(events: DataFrame, max_gap_seconds: int = 30) -> DataFrame:
    """Sessionize each match's passes, tackles and shots into possessions with their outcomes.

    A possession ends with a shot, a change of team or period, or a gap over `max_gap_seconds`.
    """
    return _group_by_possession(events, max_gap_seconds).agg(
        expr("min(clock) AS startClock"),
        expr("max(clock) AS endClock"),
        expr("count(*) AS events"),
        *event_count_aggs("passes"),
        _possession_outcome(),
    )


def _group_by_possession(events: DataFrame, max_gap_seconds: int) -> GroupedData:
    on_ball_events = events.where(f"typeId IN {(PASS, TACKLE, *SHOTS)}").dropna(
        subset=["teamId", "periodId", "clock"]
    )
    previous_event = lag(struct("teamId", "periodId", "clock", "typeId")).over(
        match_event_window()
    )
    same_possession_expr = f"""before.teamId = teamId AND before.periodId = periodId
        AND clock - before.clock <= {max_gap_seconds} AND before.typeId NOT IN {SHOTS}"""
    is_new_possession = expr(f"({same_possession_expr}) IS NOT TRUE")
    return (
        on_ball_events.withColumn("before", previous_event)
        .withColumn(
            "possession",
            count_if(is_new_possession).over(match_event_window()).cast("int"),
        )
        .groupBy("matchId", "possession", "teamId", "periodId")
    )


def _possession_outcome() -> Column:
    last_type = max_by("typeId", "seq")
    return (
        when(last_type == GOAL, "goal")
        .when(last_type == MISS, "shot")
        .otherwise("lost")
        .alias("ending")
    )


ROUTE_INPUTS = (*POSSESSION_INPUTS, "x", "y")


def mine_route_patterns(
    events: DataFrame,
    min_routes: int = 5,
    support_divisor: int = 5000,
    max_gap_seconds: int = 30,
) -> DataFrame:
    """Mine frequent sequences of two or more zones from possessions, with their outcome counts.

    A route is the sequence of a possession's pass zones, with consecutive duplicates removed.
    Patterns match as subsequences, so gaps are allowed. A pattern must occur in at least
    `min_routes` routes and at least 1 / `support_divisor` of all routes. `lift` is its shot rate
    divided by the shot rate of all routes.
    """
    zone = when(col("typeId") == PASS, zone_x("x") * ZONES_Y + zone_y("y"))
    steps = collect_list(when(zone.isNotNull(), struct("seq", zone.alias("zone"))))
    sorted_steps = sort_array(steps).alias("steps")
    possessions = _group_by_possession(events, max_gap_seconds).agg(
        sorted_steps, _possession_outcome()
    )
    route = expr(
        "filter(steps.zone, (zone, i) -> NOT zone <=> get(steps, i - 1).zone) AS route"
    )
    outcomes = {
        "possessions": "true",
        "shots": "ending != 'lost'",
        "goals": "ending = 'goal'",
    }
    count_aggs = [
        expr(f"count_if({condition}) AS {name}") for name, condition in outcomes.items()
    ]
    routes = materialize(
        possessions.where("size(steps) > 0").groupBy(route).agg(*count_aggs)
    )

    total_routes, total_shots = (
        value or 0 for value in routes.agg(F.sum("possessions"), F.sum("shots")).first()
    )
    min_support = max(min_routes, -(-total_routes // support_divisor))
    patterns = frequent_subsequences(routes, "route", list(outcomes), min_support)
    return patterns.where("size(pattern) > 1").selectExpr(
        "array_join(cast(pattern AS ARRAY<STRING>), '>') AS pattern",
        "size(pattern) AS length",
        *outcomes,
        f"try_divide(shots / possessions, {total_shots}L / {max(total_routes, 1)}L) AS lift",
    )


PASS_LINK_INPUTS = (
    "seq",
    "periodId",
    "typeId",
    "outcome",
    "teamId",
    "playerId",
    *_PASS_COORDINATES,
)


def build_pass_network(events: DataFrame) -> DataFrame:
    """Compute pass count, match count and mean length in metres per team, passer and receiver.

    The feed has no receiver field, so the receiver is inferred from the next event, provided it
    belongs to a team-mate in the same period.
    """
    next_event = lead(struct("teamId", "periodId", "playerId")).over(
        match_event_window()
    )
    completed_passes = events.withColumn("next", next_event).where(
        f"""typeId = {PASS} AND outcome = {SUCCESS} AND next.teamId = teamId
        AND next.periodId = periodId AND next.playerId != playerId"""
    )
    edge_keys = ["teamId", "passerId", "receiverId"]
    per_match = (
        completed_passes.selectExpr(
            "*", "playerId AS passerId", "next.playerId AS receiverId"
        )
        .withColumn("length", distance_metres(*_PASS_COORDINATES))
        .groupBy("matchId", *edge_keys)
        .agg(
            expr("count(*) AS passes"),
            expr("sum(length) AS metres"),
            expr("count(length) AS measured"),
        )
    )
    return per_match.groupBy(*edge_keys).agg(
        expr("sum(passes) AS passes"),
        expr("count(*) AS matches"),
        expr("try_divide(sum(metres), sum(measured)) AS meanLength"),
    )


PASS_LENGTH_INPUTS = ("league", "typeId", "outcome", *_PASS_COORDINATES)


def compute_pass_length_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate pass length quantiles per league, for completed and for failed passes.

    A mergeable sketch avoids a full sort. The relative rank error is at most 1 / `accuracy`.
    """
    percentiles = (10, 50, 90, 99)
    estimates = percentile_approx(
        distance_metres(*_PASS_COORDINATES),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return (
        events.where(f"typeId = {PASS}")
        .dropna(subset=list(_PASS_COORDINATES))
        .groupBy("league", expr(f"outcome <=> {SUCCESS} AS completed"))
        .agg(expr("count(*) AS passes"), estimates.alias("at"))
        .selectExpr(
            "* EXCEPT (at)", *(f"at[{i}] AS p{p}" for i, p in enumerate(percentiles))
        )
    )


ZONE_INPUTS = ("league", "typeId", "outcome", "x", "y")


def compute_zone_activity(events: DataFrame) -> DataFrame:
    """Count events per league, type and zone, with each zone's share of that league and type."""
    zone_counts = (
        events.dropna(subset=["typeId", "x", "y"])
        .groupBy(
            "league", "typeId", zone_x("x").alias("zoneX"), zone_y("y").alias("zoneY")
        )
        .agg(
            expr("count(*) AS events"),
            expr(f"count_if(outcome = {SUCCESS}) AS successful"),
        )
    )
    return zone_counts.selectExpr(
        "*", "events / sum(events) OVER (PARTITION BY league, typeId) AS share"
    )


SHOT_INPUTS = (
    *("eventId", "league", "matchDate", "seq", "periodId", "typeId", "outcome"),
    *("teamId", "playerId", "x", "y", "bodyPart"),
)


def enrich_shots(events: DataFrame) -> DataFrame:
    """Return each shot with its distance to goal, the score before it and the assisting player."""
    event_struct = struct("typeId", "outcome", "teamId", "periodId", "playerId")
    assist_expr = f"""if(before.typeId = {PASS} AND before.outcome = {SUCCESS}
        AND before.teamId = teamId AND before.periodId = periodId, before.playerId, NULL)"""

    def count_prior_goals(*partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy("seq")
        return count_if("goal").over(window.rowsBetween(Window.unboundedPreceding, -1))

    goals_for = count_prior_goals("matchId", "teamId")
    return filter_shots(
        events.withColumn("before", lag(event_struct).over(match_event_window()))
    ).select(
        *(
            "matchId",
            "eventId",
            "league",
            "matchDate",
            "teamId",
            "playerId",
            "bodyPart",
            "goal",
        ),
        goal_distance("x", "y").alias("distance"),
        goals_for.alias("goalsFor"),
        (count_prior_goals("matchId") - goals_for).alias("goalsAgainst"),
        expr(f"{assist_expr} AS assistPlayerId"),
    )


def filter_shots(events: DataFrame) -> DataFrame:
    """Return shots with a non-null teamId, adding a `goal` flag."""
    shots = events.where(f"typeId IN {SHOTS} AND teamId IS NOT NULL")
    return shots.withColumn("goal", expr(f"typeId = {GOAL}"))


THREAT_INPUTS = PASS_LENGTH_INPUTS


def compute_expected_threat(events: DataFrame) -> DataFrame:
    """Compute expected threat (xT), the probability that play from a zone ends in a goal.

    Shots, passes and turnovers are modelled as transitions, using each league's observed
    frequencies. Spark counts the transitions, leaving a fifty-state Markov chain per league that
    is solved exactly.
    """
    num_zones = ZONES_X * ZONES_Y
    num_zones_y = ZONES_Y

    def solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
        actions = np.bincount(transitions["start"], transitions["actions"], num_zones)
        goals = np.bincount(transitions["start"], transitions["goals"], num_zones)
        completed_passes = transitions.dropna(subset="end")
        pass_matrix = np.zeros((num_zones, num_zones))
        pass_matrix[completed_passes["start"], completed_passes["end"].astype(int)] = (
            completed_passes["actions"]
        )
        # Zones that cannot reach a goal get 0; closed loops among them would make the matrix singular.
        reaches_goal = goals > 0
        for _ in range(num_zones):
            reaches_goal |= pass_matrix @ reaches_goal > 0
        threat = np.zeros(num_zones)
        threat[reaches_goal] = np.linalg.solve(
            (np.diag(actions) - pass_matrix)[reaches_goal][:, reaches_goal],
            goals[reaches_goal],
        )
        x_indices, y_indices = np.divmod(np.arange(num_zones), num_zones_y)
        return pd.DataFrame(
            {
                "league": transitions["league"].iat[0],
                "zoneX": x_indices,
                "zoneY": y_indices,
                "actions": actions.astype(np.int64),
                "goals": goals.astype(np.int64),
                "threat": threat.clip(0, 1),
            }
        )

    is_completed_pass = expr(f"typeId = {PASS} AND outcome = {SUCCESS}")
    transitions = (
        events.where(f"typeId IN {(PASS, *SHOTS)} AND x IS NOT NULL AND y IS NOT NULL")
        .groupBy(
            "league",
            (zone_x("x") * num_zones_y + zone_y("y")).alias("start"),
            when(
                is_completed_pass, zone_x("endX") * num_zones_y + zone_y("endY")
            ).alias("end"),
        )
        .agg(expr("count(*) AS actions"), *event_count_aggs("goals"))
    )
    return transitions.groupBy("league").applyInPandas(
        solve_markov_chain,
        "league STRING, zoneX INT, zoneY INT, actions BIGINT, goals BIGINT, threat DOUBLE",
    )
