"""Tests for the iterative, spatial and approximate jobs against brute-force references.

Most run twice: with default settings, and with limits low enough to force the large-group code paths.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from pitchframe.analytics.linking import link_date_shifted_fixtures
from pitchframe.analytics.players import PROFILE_FEATURES
from pitchframe.operators.graph import connected_components, follow_pointers, page_rank
from pitchframe.operators.neighbours import nearest_neighbours
from pitchframe.operators.ordering import number_rows
from pitchframe.operators.similarity import find_similar_names
from pitchframe.plans import play, results
from pitchframe.plans.definitions import get_job_sql, build_standalone_query
from tests.brute_force import PROFILES_SQL
from tests.builders import event, event_file, frame, sw_page, sw_record, write_tables
from tests.compare import assert_same_rows, records, rows, run_sql


@pytest.fixture(params=["odd_tables", "small_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=[
        ("spark", "small_tables"),
        ("spark", "odd_tables"),
        ("cramped", "mixed_league"),
    ],
    ids="-".join,
)
def setting(request) -> tuple:
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture
def mixed_league(tmp_path) -> str:
    """Write a league with one large connected component around a hub team and two small ones."""
    rng = random.Random(1)
    pairs = [("Hub", rng.choice("ABCD")) for _ in range(15)] + [
        rng.sample("ABCD", 2) for _ in range(15)
    ]
    pairs += [("P", "Q"), ("Q", "P"), ("X", "Y")]
    matches = [
        sw_record(
            f"m{n}", *pair, rng.choices(range(3), k=2), f"2024-03-0{rng.randint(1, 3)}"
        )
        for n, pair in enumerate(pairs)
    ]
    return write_tables(tmp_path, sw_season_files=[sw_page(1, matches)])


def test_connected_components_handles_chains_hubs_and_cycles(any_session):
    rng = random.Random(2)
    chain = rng.sample(range(100, 200), 100)
    edges = [
        *itertools.pairwise(chain),
        *((300, spoke) for spoke in range(250, 299)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    rng.shuffle(edges)
    expected = [(n, 100) for n in chain] + [(n, 250) for n in [*range(250, 299), 300]]
    expected += [(1, 1), (2, 1)]
    assert_same_rows(
        rows(connected_components(frame(any_session, "a BIGINT, b BIGINT", *edges))),
        expected,
    )


def test_follow_pointers_handles_long_chains_and_cycles(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(70)]
    cyclic_edges = [
        ("a", "b"),
        ("b", "a"),
        ("tail", "a"),
        ("self", "self"),
        ("near", "self"),
    ]
    expected = [(f"c{n}", "c70", 70 - n) for n in range(70)]
    expected += [(node, None, None) for node in ("a", "b", "tail")] + [
        ("self", "self", 0),
        ("near", "self", 1),
    ]
    assert_same_rows(
        rows(
            follow_pointers(frame(spark, "a STRING, b STRING", *chain, *cyclic_edges))
        ),
        expected,
    )


def test_row_numbers_are_consecutive_with_skewed_sort_key(cramped):
    values = ["same"] * 300 + [None] * 5 + ["a", "Z", "é", "zz"]
    numbered_df = number_rows(
        frame(cramped, "value STRING", *((value,) for value in values)), ["value"]
    )
    expected = ["Z", "a", *["same"] * 300, "zz", "é", *[None] * 5]
    assert sorted(rows(numbered_df)) == list(enumerate(expected, start=1))


def test_elo_ratings_match_sequential_reference_per_league(setting):
    spark, tables = setting
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for match in sorted(
        records(run_sql(tables, get_job_sql("match_results"))),
        key=lambda m: (m["matchDate"], m["matchId"]),
    ):
        home, away = (
            (match["league"], match[side]) for side in ("homeTeamId", "awayTeamId")
        )
        prior_ratings = ratings[home], ratings[away]
        expected_score = 1 / (
            1 + 10 ** ((prior_ratings[1] - prior_ratings[0] - 60) / 400)
        )
        delta = 20 * ({"H": 1, "D": 0.5, "A": 0}[match["result"]] - expected_score)
        ratings[home] += delta
        ratings[away] -= delta
        expected.append(
            (
                match["matchId"],
                *home,
                away[1],
                *prior_ratings,
                expected_score,
                ratings[home],
                ratings[away],
            )
        )
    assert_same_rows(rows(results.elo_ratings(spark, tables)), expected)


def test_colley_ratings_match_exact_solution(setting):
    spark, tables = setting
    match_results = rows(
        run_sql(tables, get_job_sql("match_results")),
        "homeTeamId",
        "awayTeamId",
        "result",
    )
    teams = sorted({team for match in match_results for team in match[:2]})
    match_matrix, win_matrix = np.zeros((2, len(teams), len(teams)), int)
    for home, away, result in match_results:
        i, j = teams.index(home), teams.index(away)
        match_matrix[[i, j], [j, i]] += 1
        win_matrix[[i, j], [j, i]] += [result == "H", result == "A"]
    matches = match_matrix.sum(1)
    wins = win_matrix.sum(1)
    losses = win_matrix.sum(0)
    ratings = np.linalg.solve(
        np.diag(2 + matches) - match_matrix, 1 + (wins - losses) / 2
    )
    columns = (matches, wins, losses, ratings, match_matrix @ ratings / matches)
    expected = list(zip(teams, *(column.tolist() for column in columns)))
    assert_same_rows(rows(results.team_strength_ratings(spark, tables)), expected, 1e-8)


def exact_page_ranks(edges: list[tuple]) -> list[tuple]:
    edges_by_graph, ranks = defaultdict(list), []
    for graph, *edge in edges:
        edges_by_graph[graph].append(edge)
    for graph, graph_edges in edges_by_graph.items():
        nodes = sorted({node for graph_edge in graph_edges for node in graph_edge[:2]})
        weights = np.zeros((len(nodes), len(nodes)), int)
        for source, target, weight in graph_edges:
            weights[nodes.index(source), nodes.index(target)] = weight
        adjusted_weights = np.where(weights.any(1, keepdims=True), weights, 1)
        transitions = adjusted_weights / adjusted_weights.sum(1, keepdims=True)
        rank = np.linalg.solve(
            np.eye(len(nodes)) - 0.85 * transitions.T,
            np.full(len(nodes), 0.15 / len(nodes)),
        )
        ranks += zip(
            itertools.repeat(graph),
            nodes,
            *(a.tolist() for a in (weights.sum(1), weights.sum(0), rank)),
        )
    return ranks


def test_pass_centrality_matches_exact_page_rank(spark, tables):
    edges = rows(
        run_sql(tables, get_job_sql("pass_network")),
        "teamId",
        "passerId",
        "receiverId",
        "passes",
    )
    assert_same_rows(
        rows(play.player_pass_centrality(spark, tables)), exact_page_ranks(edges), 1e-8
    )


def test_page_rank_handles_graph_exceeding_single_task_limit(cramped):
    rng = random.Random(3)
    edges = [
        ("large", a, b, rng.randint(2, 3))
        for a in "abcdefgh"
        for b in "abcdefghz"
        if a != b
    ]
    edges += [("small", "a", "b", 1)]
    ranks_df = page_rank(
        frame(
            cramped, "graph STRING, source STRING, target STRING, weight BIGINT", *edges
        )
    )
    assert_same_rows(
        rows(ranks_df), [(*row[:2], row[-1]) for row in exact_page_ranks(edges)], 1e-8
    )


def test_expected_threat_matches_value_iteration(spark, tables):
    def get_zone(x, y):
        return min(int(x / 10), 9) * 5 + min(int(y / 20), 4)

    counts = defaultdict(
        lambda: (np.zeros(50, int), np.zeros(50, int), np.zeros((50, 50)))
    )
    for e in records(run_sql(tables, get_job_sql("clean_events"))):
        if e["typeId"] in (1, 4, 5) and None not in (e["x"], e["y"]):
            (actions, goals, transitions), start_zone = counts[e["league"]], get_zone(
                e["x"], e["y"]
            )
            actions[start_zone] += 1
            goals[start_zone] += e["typeId"] == 5
            if (e["typeId"], e["outcome"]) == (1, 1) and None not in (
                e["endX"],
                e["endY"],
            ):
                transitions[start_zone, get_zone(e["endX"], e["endY"])] += 1
    expected = []
    for league, (actions, goals, transitions) in counts.items():
        threat = np.zeros(50)
        for _ in range(3000):
            threat = (goals + transitions @ threat) / np.maximum(actions, 1)
        expected += [
            (league, *divmod(z, 5), int(actions[z]), int(goals[z]), float(threat[z]))
            for z in range(50)
        ]
    assert_same_rows(rows(play.expected_threat_grid(spark, tables)), expected)


def test_closed_pass_loop_has_zero_expected_threat(spark, tmp_path):
    self_loop_qualifiers = [{"id": 1, "value": "50"}, {"id": 2, "value": "50"}]
    events = [event(1, qualifier=self_loop_qualifiers), event(2, type_id=5, x=100)]
    grid_df = play.expected_threat_grid(
        spark, write_tables(tmp_path, event_files=[event_file("m1", events)])
    )
    assert sorted(rows(grid_df.where("actions > 0"), "zoneX", "threat")) == [
        (5, 0.0),
        (9, 1.0),
    ]


def assert_exact_neighbours(actual: list[tuple], points: dict, k: int) -> None:
    coords = np.array(list(points.values()))
    expected = []
    for index, name in enumerate(points):
        distances = np.sort(
            np.delete(np.linalg.norm(coords - coords[index], axis=1), index)
        )[:k]
        expected += [
            (name, rank, float(d)) for rank, d in enumerate(distances, start=1)
        ]
    assert_same_rows(
        [(name, rank, distance) for name, rank, _, distance in actual], expected
    )
    assert len(
        {(name, neighbour) for name, _, neighbour, _ in actual if name != neighbour}
    ) == len(actual)
    assert all(
        math.isclose(math.dist(points[a], points[b]), d, abs_tol=1e-9)
        for a, _, b, d in actual
    )


def test_similar_players_are_exact_nearest_neighbours(spark, tables):
    points = {
        row[0]: row[1:]
        for row in rows(run_sql(tables, PROFILES_SQL), "playerId", *PROFILE_FEATURES)
    }
    assert_exact_neighbours(rows(play.similar_players(spark, tables)), points, 5)


@pytest.mark.parametrize("size", [1, 3, 600])
def test_nearest_neighbours_handles_small_cells_outliers_and_duplicates(spark, size):
    rng = random.Random(4)
    points = {
        f"p{n}": (rng.random(), rng.random()) if n % 3 else (0.5, 0.5)
        for n in range(size)
    }
    points["p0"] = (9.0, 9.0)
    points_df = frame(
        spark,
        "id STRING, a DOUBLE, b DOUBLE",
        *((name, *coords) for name, coords in points.items()),
    )
    assert_exact_neighbours(
        rows(nearest_neighbours(points_df, "id", ["a", "b"], 5, cell_size=6)), points, 5
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_name_similarity_join_matches_brute_force(spark, threshold):
    def get_trigrams(name):
        normalized = re.sub("[^A-Za-z0-9]", "", name).lower()
        return {normalized[i : i + 3] for i in range(len(normalized) - 2)}

    rng = random.Random(5)
    base_names = [
        "".join(rng.choices("abC0 é", k=rng.randint(0, 24))) for _ in range(120)
    ]
    long_name = "".join(rng.choices("abcdefghijklmnop", k=3000))
    base_names += [long_name[:length] for length in (*range(20, 100, 3), 2500, 3000)]
    left = set(base_names)
    right = {
        base_name[rng.randint(0, 1) :] + rng.choice(["", "a", "-ab"])
        for base_name in base_names
    }
    pairs = [
        (
            a,
            b,
            len(get_trigrams(a) & get_trigrams(b))
            / len(get_trigrams(a) | get_trigrams(b)),
        )
        for a in left
        for b in right
        if get_trigrams(a)
    ]
    names = [("x", name, side is left) for side in (left, right) for name in side]
    names.append(("x", None, True))
    actual_df = find_similar_names(
        frame(spark, "block STRING, name STRING, isLeft BOOLEAN", *names),
        "block",
        threshold,
    )
    assert_same_rows(
        rows(actual_df.drop("block")), [pair for pair in pairs if pair[2] >= threshold]
    )


def test_date_shifted_fixtures_link_only_when_mutually_nearest(spark):
    feed_days = [("fm", 10), ("fm", 13), ("sw", 12), ("sw", 14), ("fm", 20), ("sw", 24)]
    links_df = frame(
        spark,
        "matchDate DATE, fmMatchId STRING, swMatchId STRING, status STRING",
        *(
            (date(2024, 3, day), f"f{day}", f"s{day}", f"{feed}_only")
            for feed, day in feed_days
        ),
    ).selectExpr("*", "'X' AS league", "'A' AS homeTeam", "'B' AS awayTeam")
    assert rows(
        link_date_shifted_fixtures(links_df), "fmMatchId", "swMatchId", "daysApart"
    ) == [("f13", "s12", -1)]


def test_approx_distinct_players_is_within_tolerance(spark, tables):
    exact_sql = """SELECT league, month, count(*) AS events, count(DISTINCT playerId) AS players
        FROM (SELECT *, strftime(matchDate, '%Y-%m') AS month FROM sw_events)
        WHERE playerId IS NOT NULL GROUP BY ROLLUP (league, month)"""
    expected = {
        row[:3]: row[3]
        for row in rows(run_sql(tables, build_standalone_query(exact_sql)))
    }
    actual = rows(play.approx_distinct_players(spark, tables))
    assert len(actual) == len(expected)
    for level, league, month, events, players in actual:
        assert level == ("month" if month else "league" if league else "all")
        assert players == pytest.approx(
            expected[league, month, events], rel=0.05, abs=2
        )


def test_pass_length_quantile_rank_error_is_within_one_percent(spark, tables):
    exact_sql = """SELECT league, coalesce(outcome = 1, false) AS completed,
            list(length ORDER BY length) AS lengths
        FROM (SELECT *, sqrt(pow((endX - x) * 1.05, 2) + pow((endY - y) * 0.68, 2)) AS length
            FROM clean_events)
        WHERE typeId = 1 AND length IS NOT NULL GROUP BY ALL"""
    expected = {
        row[:2]: row[2]
        for row in rows(run_sql(tables, build_standalone_query(exact_sql)))
    }
    actual = rows(play.approx_pass_length_quantiles(spark, tables))
    assert len(actual) == len(expected)
    for league, completed, passes, *estimates in actual:
        lengths = expected[league, completed]
        assert passes == len(lengths)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.01) * passes)
            max_rank = math.ceil((quantile + 0.01) * passes)
            lower_bound = lengths[max(min_rank, 1) - 1]
            upper_bound = lengths[min(max_rank, passes) - 1]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
