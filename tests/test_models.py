"""Test the models against simple baselines on held-out matches, and with insufficient data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from pitchframe import SwReader
from pitchframe.analytics.players import PROFILE_FEATURES
from pitchframe.models import actions, in_play, matches, shots
from pitchframe.models.classifier import TEST_FROM
from pitchframe.plans import models
from pitchframe.plans.definitions import get_job_sql, build_standalone_query
from pitchframe.runtime import materialize
from tests.brute_force import PROFILES_SQL
from tests.builders import event, event_file, sw_page, sw_record, write_tables
from tests.compare import assert_same_rows, records, rows, run_sql


def table(source) -> pd.DataFrame:
    return pd.DataFrame(records(source))


def split(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_test = pdf["matchDate"] >= TEST_FROM
    return pdf[~is_test], pdf[is_test]


@pytest.fixture(scope="module")
def events(spark, small_tables):
    return materialize(SwReader.from_tables(spark, small_tables).clean_events())


@pytest.fixture(scope="module")
def results(spark, small_tables):
    return materialize(
        SwReader.from_tables(spark, small_tables).results("matchAttendance")
    )


def test_expected_goals_model_beats_distance_bin_baseline(spark, small_tables):
    all_shots = table(run_sql(small_tables, get_job_sql("shots_with_game_state")))
    valid_shots = all_shots.dropna(subset="distance")
    train, test = split(valid_shots.assign(band=valid_shots["distance"] // 5))
    by_band = train.groupby("band")["goal"]
    predictions = table(models.expected_goals_model(spark, small_tables))
    joined = test.merge(predictions, on=["matchId", "eventId", "goal"])
    baseline = (
        joined["band"].map((by_band.sum() + 1) / (by_band.size() + 2)).fillna(0.5)
    )

    def log_loss(probs):
        return -np.log(np.where(joined["goal"], probs, 1 - probs)).mean()

    assert len(joined) == len(test) == len(predictions) > 1000
    assert joined["xg"].between(0, 1, inclusive="neither").all()
    assert log_loss(joined["xg"]) < log_loss(baseline)
    assert joined["xg"].sum() == pytest.approx(joined["goal"].sum(), rel=0.1)


@pytest.mark.parametrize(
    "tables, gain", [("small_tables", 0.0), ("large_tables", 0.04)]
)
def test_outcome_model_beats_class_prior_baseline(spark, request, tables, gain):
    data_dir = request.getfixturevalue(tables)
    train, test = split(table(run_sql(data_dir, get_job_sql("match_results"))))
    predictions = table(models.match_outcome_model(spark, data_dir))
    probs = predictions[["pHome", "pDraw", "pAway"]].to_numpy()
    assert sorted(predictions["matchId"]) == sorted(test["matchId"])
    assert (probs > 0).all() and probs.sum(axis=1) == pytest.approx(1)
    true_class_probs = probs[
        np.arange(len(predictions)), predictions["result"].map("HDA".index)
    ]
    baseline = predictions["result"].map(train["result"].value_counts(normalize=True))
    assert np.log(true_class_probs).mean() / np.log(baseline).mean() <= 1 - gain


def test_in_play_model_beats_quarter_hour_and_lead_baseline(spark, large_tables):
    states = run_sql(large_tables, get_job_sql("in_play_states")).to_pandas()
    states = states.assign(
        quarter=states["minute"] // 15, band=states["lead"].clip(-2, 2)
    )
    train, test = split(states.sort_values(["matchId", "minute"]))
    actual = models.in_play_win_probability(spark, large_tables).toArrow().to_pandas()
    actual = actual.sort_values(["matchId", "minute"])
    cols = ["matchId", "minute", "lead", "result"]
    assert np.array_equal(actual[cols], test[cols])

    probs = actual[list(matches.PROBABILITY_COLUMNS)].to_numpy()
    assert ((0 < probs) & (probs < 1)).all() and np.allclose(probs.sum(axis=1), 1)
    group_cols = ["quarter", "band", "result"]
    class_counts, totals = (
        test.join(train.groupby(keys).size().rename("n"), keys)["n"].fillna(0)
        for keys in (group_cols, group_cols[:2])
    )
    true_class_probs = probs[np.arange(len(actual)), actual["result"].map("HDA".index)]
    assert (
        -np.log(true_class_probs).mean()
        < -np.log((class_counts + 1) / (totals + 3)).mean()
    )


def test_in_play_model_does_not_leak_future_events(results, events):
    def predict_first_half(events_df) -> list[tuple]:
        return rows(
            in_play.predict_win_probabilities(results, events_df).where("minute <= 45")
        )

    masked_df = events.withColumn(
        "typeId", expr(f"if(matchDate >= '{TEST_FROM}' AND clock >= 2700, 1, typeId)")
    )
    assert_same_rows(
        predict_first_half(masked_df), predict_first_half(events), tolerance=1e-3
    )


def test_attendance_model_beats_home_team_mean_baseline(spark, small_tables):
    query = "SELECT matchId, matchDate, homeTeamId, matchAttendance FROM wide_results"
    games = table(run_sql(small_tables, build_standalone_query(query)))
    train, test = split(games[games["matchAttendance"] > 0])
    predictions = table(models.attendance_model(spark, small_tables))
    assert sorted(predictions["matchId"]) == sorted(
        set(games["matchId"]) - set(train["matchId"])
    )
    assert set(predictions.query("usage == 'test'")["matchId"]) == set(test["matchId"])
    assert predictions["predicted"].between(1, 1e6).all()

    log_attendance = np.log(train["matchAttendance"])
    joined = test.merge(predictions)
    team_means = log_attendance.groupby(train["homeTeamId"]).mean()
    baseline = joined["homeTeamId"].map(team_means).fillna(log_attendance.mean())
    errors = [
        ((estimate - np.log(joined["attendance"])) ** 2).mean()
        for estimate in (np.log(joined["predicted"]), baseline)
    ]
    assert errors[0] < errors[1]


def test_role_cluster_inertia_does_not_exceed_mean_x_quartile_baseline(
    spark, small_tables
):
    actual = models.player_role_clusters(spark, small_tables).toArrow()
    assert_same_rows(
        rows(actual.drop_columns("role")), rows(run_sql(small_tables, PROFILES_SQL))
    )
    players = table(actual)
    features = players[list(PROFILE_FEATURES)]
    centroids = features.groupby(players["role"]).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    nearest_role = distances.argmin(axis=1) + 1

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["meanX"].is_monotonic_increasing
    )
    assert (nearest_role == players["role"]).mean() >= 0.97
    assert compute_inertia(players["role"]) <= compute_inertia(
        pd.qcut(players["meanX"], 4, labels=False)
    )


def test_expected_goals_model_does_not_leak_test_labels(events):
    flipped_type = expr(
        f"if(matchDate >= DATE '{TEST_FROM}' AND typeId IN (4, 5), 9 - typeId, typeId)"
    )
    before_df, after_df = (
        shots.predict_expected_goals(df).drop("goal")
        for df in (events, events.withColumn("typeId", flipped_type))
    )
    assert_same_rows(rows(after_df), rows(before_df), 1e-4)


def test_outcome_model_does_not_leak_same_day_or_future_results(results):
    test_dates = sorted(
        day for (day,) in rows(results.select("matchDate")) if day >= TEST_FROM
    )
    cutoff = lit(test_dates[len(test_dates) // 2])
    modified_df = results.withColumn(
        "homeGoals", when(col("matchDate") >= cutoff, 9).otherwise(col("homeGoals"))
    )
    eval_df = results.where(col("matchDate") <= cutoff)
    before_df, after_df = (
        matches.predict_outcomes(df).join(eval_df, "matchId", "left_semi")
        for df in (results, modified_df)
    )
    assert_same_rows(rows(after_df), rows(before_df), 1e-4)


def test_attendance_model_does_not_leak_test_labels(results):
    inflated = expr(f"if(matchDate >= DATE '{TEST_FROM}', 5, 1) * matchAttendance")
    before_df, after_df = (
        matches.predict_attendance(df).drop("attendance")
        for df in (results, results.withColumn("matchAttendance", inflated))
    )
    assert_same_rows(rows(after_df), rows(before_df), 1e-6)


def test_action_model_is_calibrated_and_beats_constant_rates(spark, small_tables):
    metrics = table(models.action_value_calibration(spark, small_tables))
    overall = (
        metrics.drop(columns="kind").mul(metrics["states"], axis=0).sum()
        / metrics["states"].sum()
    )
    rates = overall[["observedScoring", "observedConceding"]].to_numpy()
    rates = np.append(rates, 1 - rates.sum())
    assert overall["logLoss"] < 0.85 * -(rates * np.log(rates)).sum()
    assert overall["predictedScoring"] == pytest.approx(
        overall["observedScoring"], rel=0.15
    )


def test_action_values_reward_goals_and_penalize_turnovers(events):
    values = table(
        actions.value_actions(events).join(
            events.drop("playerId", "typeId"), ["matchId", "eventId"]
        )
    )
    passes = values[values["typeId"] == 1]
    completed = passes["outcome"] == 1
    forward = passes["endX"] > passes["x"]
    assert values.groupby("typeId")["value"].mean().idxmax() == 5
    assert values.query("typeId == 4")["value"].mean() < 0
    assert (
        passes[~completed]["value"].mean()
        < 0
        < passes[completed & forward]["value"].mean()
    )
    by_direction = passes[completed].groupby(forward)["value"].mean()
    assert by_direction[False] < by_direction[True]


def test_players_are_ranked_by_total_action_value(spark, odd_tables):
    ranked = table(models.action_value_model(spark, odd_tables)).sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert ranked["valueAdded"].is_monotonic_decreasing and ranked["playerId"].is_unique
    for component_cols in (
        ["offensiveValue", "defensiveValue"],
        ["passValue", "tackleValue", "foulValue", "shotValue"],
    ):
        assert ranked[component_cols].sum(axis=1).to_numpy() == pytest.approx(
            ranked["valueAdded"].to_numpy()
        )


def test_edge_case_rows_get_valid_predictions(spark, odd_tables):
    def load_test_split(job_name: str) -> pd.DataFrame:
        return split(table(run_sql(odd_tables, get_job_sql(job_name))))[1]

    xg_predictions = table(models.expected_goals_model(spark, odd_tables))
    assert (
        len(xg_predictions)
        == load_test_split("shots_with_game_state")["distance"].count()
    )
    assert xg_predictions["xg"].between(0, 1, inclusive="neither").all()

    outcomes = table(models.match_outcome_model(spark, odd_tables))
    assert sorted(outcomes["matchId"]) == sorted(
        load_test_split("match_results")["matchId"]
    )
    assert outcomes[["pHome", "pDraw", "pAway"]].sum(
        axis=1
    ).to_numpy() == pytest.approx(1)

    attendance = table(models.attendance_model(spark, odd_tables))
    assert (
        set(attendance["matchId"]) > set(outcomes["matchId"])
        and attendance["matchId"].is_unique
    )
    assert attendance["predicted"].between(1, 1e5).all()

    profiles_df = models.player_role_clusters(spark, odd_tables).drop("role")
    assert_same_rows(rows(profiles_df), rows(run_sql(odd_tables, PROFILES_SQL)))


def test_models_predict_for_unseen_teams_from_one_training_match(spark, tmp_path):
    train_match = sw_record("m1", date="2023-05-01")
    test_match = sw_record("m2", "New", "Newer")
    train_match["liveData"]["matchDetailsExtra"] = {"attendance": 500}
    data_dir = write_tables(
        tmp_path, sw_season_files=[sw_page(1, [train_match, test_match])]
    )
    [(match_id, _, *probs)] = rows(models.match_outcome_model(spark, data_dir))
    assert match_id == "m2" and min(probs) > 0.1 and sum(probs) == pytest.approx(1)
    assert rows(models.attendance_model(spark, data_dir)) == [
        ("m2", "imputed", None, pytest.approx(500))
    ]
    assert models.match_outcome_model(
        spark, data_dir, test_from=date(2020, 1, 1)
    ).isEmpty()


def test_expected_goals_output_is_empty_with_single_class_training_data(
    spark, tmp_path
):
    files = [
        event_file("m1", [event(1, type_id=4)], date="2023-05-01"),
        event_file("m2", [event(1, type_id=5)]),
    ]
    assert models.expected_goals_model(
        spark, write_tables(tmp_path, event_files=files)
    ).isEmpty()


def test_clustering_handles_fewer_players_than_roles(spark, tmp_path):
    match_events = [
        event(n, player=f"p{n % 2}", x=90 - 80 * (n % 2)) for n in range(20)
    ]
    roles_df = models.player_role_clusters(
        spark, write_tables(tmp_path, event_files=[event_file("m1", match_events)])
    )
    assert sorted(rows(roles_df, "playerId", "role")) == [("p0", 2), ("p1", 1)]
