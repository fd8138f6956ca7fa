"""Jobs that fit a model and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchframe.analytics.players import PROFILE_INPUTS, build_player_profiles
from pitchframe.models import actions, in_play, matches, roles, shots
from pitchframe.models.classifier import TEST_FROM
from pitchframe.readers import SwReader
from pitchframe.sources.landing import Landing


def expected_goals_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train on shots before `test_from` and predict the goal probability of each remaining shot."""
    events = SwReader.open(spark, data_dir).clean_events(shots.EXPECTED_GOAL_INPUTS)
    return shots.predict_expected_goals(events, test_from)


def match_outcome_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict home win, draw and away win probabilities per test-set match from earlier results."""
    return matches.predict_outcomes(SwReader.open(spark, data_dir).results(), test_from)


def in_play_win_probability(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict per-minute win probabilities for each test-set match from the current game state.

    Uses complete logs where available.
    """
    reader = SwReader(Landing.open(spark, data_dir).with_complete_logs())
    events = reader.clean_events(in_play.IN_PLAY_INPUTS)
    return in_play.predict_win_probabilities(reader.results(), events, test_from)


def attendance_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict attendance for test-set matches and for matches with a missing or invalid value."""
    results = SwReader.open(spark, data_dir).results("matchAttendance")
    return matches.predict_attendance(results, test_from)


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four roles based on the location and type of their actions."""
    events = SwReader.open(spark, data_dir).clean_events(PROFILE_INPUTS)
    return roles.assign_roles(build_player_profiles(events))


def action_value_model(
    spark: SparkSession, data_dir: str, train_before: date | None = None
) -> DataFrame:
    """Rank players by how much their actions change scoring and conceding probabilities."""
    events = SwReader.open(spark, data_dir).clean_events(actions.ACTION_INPUTS)
    return actions.rank_players(actions.value_actions(events, train_before))


def action_value_calibration(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Compare the action value model's predicted and observed goal rates on the test set."""
    events = SwReader.open(spark, data_dir).clean_events(actions.ACTION_INPUTS)
    return actions.evaluate_on_holdout(events, test_from)
