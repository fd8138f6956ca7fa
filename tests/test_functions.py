"""Example-based and property-based tests for column expressions. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, degrees, expr, lit

from pitchframe.functions import documents, keys, matches, pitch, values
from pitchframe.functions.documents import DOUBLE, INT, TEXT, array_of, struct_of
from tests.brute_force import as_text, get_path, get_list_at_path, load_json
from tests.builders import evaluate, frame
from tests.compare import rows

property_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def assert_evaluates_to(spark, expression, cases: dict):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_is_valid_json_requires_single_well_formed_value(spark):
    valid = ["{}", ' {"a": [1]}\n', "3", '"text"', "null", "[1, 2]"]
    invalid = [
        None,
        "",
        " ",
        "{} {}",
        "{},{}",
        "{}]",
        "{}]}",
        "{} junk",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
    ]
    assert_evaluates_to(
        spark,
        documents.is_valid_json("text"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_json_list_length_is_null_for_invalid_documents(spark):
    cases = {
        '{"a": [{}, 3, null, "x", []]}': 5,
        '{"a": []}': 0,
        '{"a": [{}, {}': None,
        '{"a": [{}]} junk': None,
        '{"a": [{}]}, {"a": [{}]}': None,
        '{"a": [{"b": tru}, {}]}': None,
        '[{"a": [{}]}]': None,
        '{"A": [{}]}': None,
        '{"a": "[{}]"}': None,
        '{"a": {}}': None,
    }
    assert_evaluates_to(spark, documents.json_list_length("text", "a"), cases)


def test_rejects_json_envelope_injection(spark):
    payloads = [
        '{"a":[{"id":1}]}],"x":[1',
        '{"a":[{"id":2}]}],"closed":true} junk',
        '{"a":[{"id":3}]},{}]} junk',
        '{"a":[{"id":4}]},"end"] junk',
        '{"a":[{"id":5}]}],"items":[{"a":[]}',
    ]
    assert_evaluates_to(
        spark, documents.is_valid_json("text"), dict.fromkeys(payloads, False)
    )
    assert_evaluates_to(
        spark, documents.json_list_length("text", "a"), dict.fromkeys(payloads)
    )
    assert_evaluates_to(
        spark,
        documents.read_json("text", "", documents.map_of(TEXT)),
        dict.fromkeys(payloads),
    )


def test_number_parsing_is_independent_of_sibling_elements(spark):
    literals = {
        **dict.fromkeys(['"50f"', '"7d"', '"0x1p3"', '"Infinity"'], (None, None)),
        **dict.fromkeys(["1.0", '"1"', "1e0"], (1, 1.0)),
        '".5"': (None, 0.5),
    }
    cases = {
        f'{{"a": [{{"i": {literal}, "d": {literal}}}{sibling}]}}': {
            "i": as_int,
            "d": as_double,
        }
        for literal, (as_int, as_double) in literals.items()
        for sibling in ("", ", 7", ', {"i": "2"}')
    }
    assert_evaluates_to(
        spark, documents.read_json("text", "a", array_of(i=INT, d=DOUBLE))[0], cases
    )


def test_read_json_coerces_numeric_strings(spark):
    literals = [
        "3",
        '"3"',
        '"n/a"',
        '""',
        '"12,345"',
        "3.5",
        "true",
        "[3]",
        "3000000000",
        '"NaN"',
    ]
    texts = [f'{{"n": {literal}}}' for literal in literals]
    assert evaluate(spark, documents.read_json("text", "n", INT), texts) == [
        3,
        3,
        *[None] * 8,
    ]
    number = values.finite(documents.read_json("text", "n", DOUBLE))
    assert evaluate(spark, number, texts) == [
        3,
        3,
        None,
        None,
        None,
        3.5,
        None,
        None,
        3e9,
        None,
    ]


def test_json_field_names_are_case_sensitive(spark):
    schema = struct_of(var=TEXT, reviews=array_of(id=TEXT))
    cases = {
        '{"var": 1, "VAR": [{"id": 2}]}': {"var": "1", "reviews": [{"id": "2"}]},
        '{"var": 1, "VAR": [7]}': {"var": "1", "reviews": [None]},
        '{"reviews": []}': {"var": None, "reviews": None},
    }
    assert_evaluates_to(
        spark, documents.read_json("text", "", schema, {"reviews": "VAR"}), cases
    )


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**40), 2**40)
    | st.text('aé"\\]} ', max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("ab"), children, max_size=1),
    max_leaves=6,
)
malformed_documents = st.builds(
    lambda items, end, suffix: json.dumps({"a": items})[: end or None] + suffix,
    st.lists(json_values, max_size=4),
    st.sampled_from([0, 0, 0, -1, -3]),
    st.sampled_from(["", "", "", "}", "]}", ",1"]),
)


@property_settings
@given(st.lists(malformed_documents, min_size=25, max_size=25))
def test_read_json_matches_stdlib_parser(spark, texts):
    def parse_expected(text):
        items = get_list_at_path(load_json(text), "a")
        return (
            None
            if items is None
            else [as_text(get_path(item, "b", "a")) for item in items]
        )

    parsed = documents.read_json("text", "a", array_of(b=struct_of(a=TEXT)))
    assert evaluate(spark, parsed["b"]["a"], texts) == list(map(parse_expected, texts))


def test_as_feed_date_rejects_invalid_and_partial_dates(spark):
    invalid = [
        "2023-02-30Z",
        "2023-7-1",
        "2023",
        " 2023-07-21",
        "2023-07-21T10:00",
        "0000-01-01",
        None,
    ]
    valid = {"2023-07-21Z": date(2023, 7, 21), "2024-02-29": date(2024, 2, 29)}
    assert_evaluates_to(
        spark, values.as_feed_date("text"), valid | dict.fromkeys(invalid)
    )


def test_parse_kickoff_defaults_to_utc(spark):
    five_pm_utc = [
        "2023-07-21T17:00:00Z",
        "2023-07-21 17:00:00",
        "2023-07-21T17:00",
        "2023-07-21T19:00+02:00",
    ]
    cases = {
        **dict.fromkeys(
            [*five_pm_utc, "2023-07-21T19:00:00+0200", "21 Jul 2023 17:00"],
            datetime(2023, 7, 21, 17),
        ),
        "2023-07-21": datetime(2023, 7, 21),
        "2023-07-21T17:00:00.250": datetime(2023, 7, 21, 17, 0, 0, 250_000),
        "2024-07-19T23:30:00-02:00": datetime(2024, 7, 20, 1, 30),
        **dict.fromkeys(
            ["", "TBD", "2023", "2023-02-30T17:00:00Z", "30 Feb 2023 17:00", None]
        ),
    }
    assert_evaluates_to(spark, matches.parse_kickoff("text"), cases)
    custom_format_expr = matches.parse_kickoff("text", ["dd.MM.yyyy HH:mm"])
    assert_evaluates_to(
        spark,
        custom_format_expr,
        {"21.07.2023 17:00": datetime(2023, 7, 21, 17), "21 Jul 2023 17:00": None},
    )


def test_split_score_parses_each_side_independently(spark):
    cases = {
        "2 - 1": [2, 1],
        "10-0": [10, 0],
        "1 - ?": [1, None],
        "x": [None, None],
        None: [None, None],
    }
    assert_evaluates_to(spark, array(*matches.split_score("text")), cases)


def test_game_id_requires_both_teams_but_not_date(spark):
    kickoff = matches.parse_kickoff("text")
    away = lit("Hill")
    cases = {
        "2024-07-19T23:30:00-02:00": "2024-07-20 Harbour-Hill",
        "TBD": "Harbour-Hill",
    }
    assert_evaluates_to(spark, matches.game_id(kickoff, lit("Harbour"), away), cases)
    assert_evaluates_to(spark, matches.game_id(kickoff, "text", away), {None: None})


def test_parse_season_url_extracts_id_label_and_end_year(spark):
    parts = matches.parse_season_url("text")
    cases = {
        "/en/soccer/cup-2024/ab1234/fixtures": [
            "/en/soccer/cup-2024/ab1234/results",
            "ab1234",
            "2024",
            "2024",
        ],
        "/soccer/x-2023-2024/s/results": [
            "/soccer/x-2023-2024/s/results",
            "s",
            "2023-2024",
            "2024",
        ],
        "/soccer/cup/s/fixtures": ["/soccer/cup/s/results", None, None, None],
        "": ["", None, None, None],
    }
    assert_evaluates_to(
        spark, array(*(part.cast("string") for part in parts.values())), cases
    )


def test_payload_keys_and_kinds(spark):
    key = keys.payload_key("match", "text", lit("2024"), lit("7"))
    assert_evaluates_to(spark, key, {"X-Cup": "matches/X-Cup_2024_7.html", None: None})
    kinds = {
        "leagues.json": "catalog",
        "leagues/X.json": "league",
        "events/x.html.part": "other",
    }
    assert_evaluates_to(spark, keys.payload_kind("text"), kinds)
    with pytest.raises(ValueError, match="season"):
        keys.payload_key("lineup", "text")


def test_malformed_event_keys_parse_to_nulls(spark):
    malformed = [
        *(
            "events/X_2023-02-30 A vs B_m1.html",
            "events/X_undated_m1.html",
            "Events/X_2024-07-19 A_m1.html",
        ),
        *(
            "events/_2024-07-19 A_m1.html",
            "events/X_2024-07-19 A_.html",
            "events/X_2024-07-19 A_m1.html\n",
        ),
    ]
    parts = array(
        *(part.cast("string") for part in keys.parse_event_key("text").values())
    )
    assert_evaluates_to(spark, parts, dict.fromkeys(malformed, [None] * 4))


plain_names = st.text("aÉ2 .-&'\n", min_size=1, max_size=8)


@property_settings
@given(
    st.lists(
        st.tuples(plain_names, st.text("a_/é .+%"), plain_names, st.dates()),
        min_size=20,
    )
)
def test_event_key_round_trip(spark, match_rows):
    df = frame(spark, "league STRING, match STRING, id STRING, date DATE", *match_rows)
    key = keys.event_key("league", "date", "match", "id")
    expected = [
        (league, match.replace("/", ""), id_, day)
        for league, match, id_, day in match_rows
    ]
    assert (
        rows(
            df.withColumns(keys.parse_event_key(key)),
            "league",
            "match",
            "matchId",
            "matchDate",
        )
        == expected
    )


def test_zone_boundaries_belong_to_higher_zone(spark):
    assert_evaluates_to(
        spark,
        pitch.zone_x(expr("double(text)")),
        {"0": 0, "9.9": 0, "10": 1, "100": 9, None: None},
    )


def test_goal_distance_and_angle_from_penalty_spot(spark):
    x, y = lit(100 - 11 / 1.05), lit(50.0)
    [actual] = evaluate(
        spark, array(pitch.goal_distance(x, y), degrees(pitch.goal_angle(x, y))), [""]
    )
    assert actual == pytest.approx([11, 36.8], abs=0.02)
