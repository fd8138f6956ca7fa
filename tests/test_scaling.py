"""Test the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from pitchframe import FmReader, SwReader
from pitchframe.operators.graph import connected_components
from pitchframe.operators.joins import salted_join, with_group_aggregates
from pitchframe.operators.ordering import SkewSafeWindow
from pitchframe.plans import jobs
from pitchframe.runtime import (
    CHECKPOINT_DIR,
    materialize_lookup,
    materialize,
    release,
    scratch_path,
)


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Return a physical plan helper, mocking a large input to skip small-input repartitioning."""
    monkeypatch.setattr("pitchframe.runtime.input_bytes", lambda df: 10**14)

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, most_shuffles",
    [
        *[
            ("event_qualifiers", 0),
            ("sw_matches", 1),
            ("sw_var_reviews", 1),
            ("unwrap_jsonp", 1),
        ],
        *[
            ("clean_events", 1),
            ("possession_sequences", 1),
            ("shots_with_game_state", 1),
        ],
        *[
            ("team_match_stats", 1),
            ("pass_network", 2),
            ("match_results", 2),
            ("goal_reconciliation", 3),
        ],
    ],
)
def test_jobs_stay_in_jvm_and_within_shuffle_limit(
    spark, small_tables, plan_of, name, most_shuffles
):
    plan = plan_of(jobs()[name](spark, small_tables))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name, rereads",
    [("match_results", 0), ("var_summary", 0), ("pitch_zone_activity", 1)],
)
def test_filters_do_not_duplicate_json_parsing(
    spark, small_tables, plan_of, name, rereads
):
    """One operator does all parsing, including the reparse for event files with numeric type mismatches."""
    plan = plan_of(jobs()[name](spark, small_tables))
    parse_counts = [
        line.count("from_json(") for line in plan.splitlines() if "from_json(" in line
    ]
    assert parse_counts == [1 + rereads]


def test_partial_deduplication_runs_before_each_shuffle(spark, small_tables, plan_of):
    plan = plan_of(jobs()["match_results"](spark, small_tables))
    assert plan.count("row_number(), 1, Partial") == count_shuffles(plan)


def test_manifest_prunes_body_column(spark, small_tables, plan_of):
    assert "body" not in plan_of(jobs()["event_file_manifest"](spark, small_tables))


def test_league_filter_is_pushed_down_to_scan(spark, small_tables, plan_of):
    reader = SwReader.from_tables(spark, small_tables, leagues="AVL-Crown League")
    assert "StringStartsWith(file_key,events/AVL-Crown League_)" in plan_of(
        reader.events()
    )


def test_only_lookups_within_size_limit_are_broadcast(cramped, plan_of):
    facts_df = cramped.range(100)
    assert "Broadcast" in plan_of(
        facts_df.join(materialize_lookup(cramped.range(1)), "id")
    )
    assert "Broadcast" not in plan_of(
        facts_df.join(materialize_lookup(cramped.range(4)), "id")
    )


def test_lookup_is_sized_in_bytes_and_computed_once(cramped, plan_of):
    call_count = cramped.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        return batches

    large_row_df = cramped.range(0, 1, 1, 1).selectExpr("id", "repeat('x', 50) AS body")
    lookup_df = materialize_lookup(
        large_row_df.mapInArrow(count_calls, large_row_df.schema)
    )
    joined_df = cramped.range(100).join(lookup_df, "id")
    assert "Broadcast" not in plan_of(joined_df)
    assert (joined_df.count(), call_count.value) == (1, 1)


def test_connected_components_releases_only_its_own_checkpoints(cramped, tmp_path):
    checkpoint_dir = Path(cramped.conf.get(CHECKPOINT_DIR))
    cramped.range(0, 60, 1, 4).selectExpr("id", "id + 1 AS next").write.parquet(
        f"{tmp_path}/chain"
    )
    edges_df = cramped.read.parquet(f"{tmp_path}/chain")
    before = set(checkpoint_dir.glob("stage-*"))
    components_df = connected_components(edges_df)
    assert len(set(checkpoint_dir.glob("stage-*")) - before) == 1
    release(edges_df, components_df)
    assert (edges_df.count(), components_df.where("component = 0").count()) == (60, 61)


def test_group_aggregates_keep_hot_key_distributed_across_partitions(cramped):
    df = materialize(
        cramped.range(0, 900, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    )
    result_df = with_group_aggregates(df, ["key"], expr("count(*) AS size"))
    row_counts = Counter(
        map(tuple, result_df.select("size", spark_partition_id()).collect())
    )
    hot_key_counts = [count for (size, _), count in row_counts.items() if size == 300]
    assert (row_counts.total(), sum(hot_key_counts)) == (900, 300) and max(
        hot_key_counts
    ) < 100


def test_salted_join_distributes_hot_key_across_partitions(cramped):
    left = cramped.range(90).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS a")
    right = left.toDF("key", "b")
    actual = (
        salted_join(left, right, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in actual) == sorted(
        map(tuple, left.join(right, "key").collect())
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 2


def test_skew_safe_window_distributes_hot_key_across_partitions(cramped):
    df = cramped.range(900).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    result_df = (
        SkewSafeWindow.of(df, ["key"], ["id"])
        .with_running_counts(number=lit(True))
        .frame()
    )
    hot_key_rows = [
        row
        for row in result_df.withColumn("task", spark_partition_id()).collect()
        if not row.key
    ]
    assert sorted((row.id, row.number) for row in hot_key_rows) == [
        (3 * n, n + 1) for n in range(300)
    ]
    assert len({row.task for row in hot_key_rows}) > 1


def nodes_with_bodies(plan: str, operator_pattern: str) -> list[str]:
    """Return the plan nodes matching `operator_pattern` whose input has a `body` column."""
    nodes = re.findall(
        rf"^\(\d+\) (?:{operator_pattern})\b.*\nInput .*", plan, re.MULTILINE
    )
    return [node for node in nodes if "body#" in node]


def test_events_are_rebalanced_by_league_regardless_of_size(
    spark, small_tables, plan_of
):
    plan = plan_of(SwReader.open(spark, small_tables).events())
    assert count_shuffles(plan) == 1 and re.search(
        r"hashpartitioning\(league.*REBALANCE", plan
    )


def test_match_documents_are_exchanged_once_and_parsed_once(
    spark, small_tables, plan_of
):
    reader = FmReader.open(spark, small_tables)
    plan = plan_of(reader.games())
    assert len(nodes_with_bodies(plan, "Exchange|BroadcastExchange")) == 1
    assert plan.count("parseJson(") == 1 and "games" in reader.bulk_tables


def test_store_reads_season_pages_once(spark, odd_tables, tmp_path, monkeypatch):
    reader = SwReader.open(spark, odd_tables)
    calls = []
    original = reader.season_pages
    monkeypatch.setattr(
        reader, "season_pages", lambda *args: calls.append(1) or original(*args)
    )
    stored_tables = reader.store(str(tmp_path))
    assert len(calls) == 1
    assert stored_tables["reviews"].count() == reader.reviews().count() > 0


def test_event_bodies_are_not_passed_to_python_operators(
    spark, small_tables, monkeypatch
):
    df_class, input_columns = type(spark.range(0)), []
    original = df_class.mapInArrow

    def map_in_arrow_spy(df, *args):
        input_columns.append(df.columns)
        return original(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    for name in ("event_schema_profile", "events_flattened"):
        jobs()[name](spark, small_tables)
    assert input_columns == [["shape"], ["shape"]]


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(spark.conf.get(CHECKPOINT_DIR) in path for path in paths)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")
