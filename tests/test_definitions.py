"""Tests that jobs with a SQL definition return exactly the same rows as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitchframe.plans import jobs
from pitchframe.plans.definitions import get_job_sql, definitions
from pitchframe.sources.landing import TABLE_SCHEMAS
from tests.builders import write_tables
from tests.compare import assert_matches_sql

DEFINED_JOBS = [name for name in jobs() if name in definitions()]

# Jobs that use a different code path when a group or a lookup table is large.
SIZE_AWARE_JOBS = [
    *(
        "alias_chain_resolution",
        "fm_schedule_ordered",
        "fm_team_games",
        "sw_event_backlog",
    ),
    *("league_standings", "team_form", "team_streaks", "player_team_spells"),
    *("match_change_history", "team_identity_clusters", "similar_team_names"),
    *("match_quality_checks", "event_file_audit", "payload_health"),
    *("alias_suggestions", "fm_games", "fm_schedule", "sw_matches", "attach_payloads"),
    *("attack_patterns", "complete_log_load", "sw_matches_upsert"),
]


def parametrize_cases(names, session: str, tables: str):
    return pytest.mark.parametrize(
        "case", [(name, session, tables) for name in names], ids=names
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="module")
def outputs(request):
    """Yield a future per selected case, run concurrently as small jobs mostly wait on planning."""

    def run_job(name, session, tables):
        return jobs()[name](session, tables).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_job, case[0], *map(request.getfixturevalue, case[1:]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@parametrize_cases(SIZE_AWARE_JOBS, "cramped", "odd_tables")
def test_large_data_code_paths_match_sql_definition(case, outputs, odd_tables):
    assert_matches_sql(outputs[case].result(), odd_tables, get_job_sql(case[0]))


@parametrize_cases(list(jobs()), "spark", "empty_tables")
def test_empty_input_returns_typed_empty_table(case, outputs):
    output = outputs[case].result()
    planning_jobs = ("fetch_plan", "download_cycle", "download_requests")
    missing_catalogues = 2 if case[0] in planning_jobs else 0
    assert output.num_rows == missing_catalogues
    assert output.schema.names and "null" not in map(str, output.schema.types)
