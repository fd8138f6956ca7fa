"""Tests for the season forecast, checked against an enumeration of all possible outcomes."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

import pytest

from pitchframe.analytics import forecast
from pitchframe.operators.groups import apply_to_bundles
from pitchframe.plans import results
from tests.builders import sw_page, sw_record, write_tables
from tests.compare import rows

PLAYED = [
    ("A", "B", (2, 0)),
    ("B", "C", (1, 1)),
    ("C", "A", (0, 1)),
    ("E", "A", (3, 0)),
]
REMAINING = [("A", "C"), ("B", "A"), ("C", "D"), ("C", "D"), ("D", "B")]


def with_group(record: dict, group: str = "North") -> dict:
    record["matchInfo"]["series"] = {"name": group}
    return record


def test_forecast_matches_exhaustive_enumeration(spark, tmp_path):
    records = [
        *(with_group(sw_record(f"p{n}", *match)) for n, match in enumerate(PLAYED)),
        *(
            with_group(sw_record(f"r{n}", *m, status="Fixture"))
            for n, m in enumerate(REMAINING)
        ),
        with_group(sw_record("r0", *REMAINING[0], status="Postponed")),
        with_group(sw_record("off", "A", "B", status="Cancelled")),
        with_group(sw_record("self", "A", "A", status="Fixture")),
        with_group(sw_record("over", "X", "Y"), "South"),
        sw_record("no group", "A", "B", status="Fixture"),
    ]
    tables = write_tables(tmp_path, sw_season_files=[sw_page(1, records)])
    ratings = defaultdict(lambda: 1500.0)
    p_draw = 1 / 5
    elo_columns = ("matchId", "homeTeamId", "awayTeamId", "homeAfter", "awayAfter")
    for _, home, away, *updated in sorted(
        rows(results.elo_ratings(spark, tables), *elo_columns)
    ):
        ratings[home], ratings[away] = updated

    def get_outcomes(home: str, away: str):
        p_home = 1 / (1 + 10 ** ((ratings[away] - ratings[home] - 60) / 400))
        wins = ((1 - p_draw) * p_home, {home: 3}), (
            (1 - p_draw) * (1 - p_home),
            {away: 3},
        )
        return [*wins, (p_draw, {home: 1, away: 1})]

    points = {"a": 6, "b": 1, "c": 1, "d": 0, "e": 3}
    expected = {team: [0.0, 0.0, 0.0] for team in points}
    for scenario in product(
        *(get_outcomes(home.lower(), away.lower()) for home, away in REMAINING)
    ):
        probability = math.prod(p for p, _ in scenario)
        totals = [
            pts + sum(earned.get(team, 0) for _, earned in scenario)
            for team, pts in points.items()
        ]
        for metrics, pts in zip(expected.values(), totals):
            metrics[0] += probability * pts
            metrics[1] += probability * (pts == max(totals)) / totals.count(pts)
            metrics[2] += probability * (pts == min(totals)) / totals.count(pts)

    actual = sorted(
        rows(results.season_forecast(spark, tables).drop("league", "season"))
    )
    assert [row[:4] for row in actual] == [
        ("North", team, pts, remaining)
        for (team, pts), remaining in zip(points.items(), (2, 2, 3, 3, 0))
    ]
    for _, team, _, _, mean, *probabilities in actual:
        assert mean == pytest.approx(expected[team][0])
        assert probabilities == pytest.approx(expected[team][1:], abs=0.015)


def test_large_group_is_simulated_in_blocks(spark, tmp_path, monkeypatch):
    bundle_counts = []

    def spy_apply_to_bundles(stacked_df, key, *args):
        bundle_counts.append(stacked_df.select(key).distinct().count())
        return apply_to_bundles(stacked_df, key, *args)

    monkeypatch.setattr(forecast, "apply_to_bundles", spy_apply_to_bundles)
    fixtures = [("A", "B"), ("B", "A")] * 500
    records = [
        with_group(sw_record(f"r{n}", *m, status="Fixture"))
        for n, m in enumerate(fixtures)
    ]
    tables = write_tables(tmp_path, sw_season_files=[sw_page(1, records)])
    columns = "remaining", "expectedPoints", "firstChance", "lastChance"
    remaining, means, *finish_probs = zip(
        *rows(results.season_forecast(spark, tables), *columns)
    )
    assert bundle_counts[0] > 1
    assert remaining == (1000, 1000) and means == pytest.approx([1500, 1500])
    for probs in finish_probs:
        assert sum(probs) == pytest.approx(1) and probs == pytest.approx(
            [0.5, 0.5], abs=0.015
        )
