"""Tests for extraction, checked against hand-written pages and Python's HTML and JSON parsers.

All pages, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql.functions import lit, size

from pitchframe import read_table
from pitchframe.functions import markup
from pitchframe.plans import downloads, steps
from tests import brute_force
from tests.brute_force import as_text, get_path, get_list_at_path
from tests.builders import day, evaluate, read_rows, write_tables
from tests.compare import assert_same_rows, records, rows

SCRIPT_CASES = {
    "<SCRIPT id='a>b' TYPE=application/json>1</script >": ["1"],
    '<script type="application/json">"<!--"</script><script type="application/json">2</script>': [
        '"<!--"',
        "2",
    ],
    '<!-- <script type="application/json">1</script> -->': [],
    '<!-- never closed <script type="application/json">1</script>': [],
    '<script data-type="application/json">1</script>': [],
    '<script title="type=application/json" type="text/plain">1</script>': [],
    '<scripted type="application/json">1</scripted>': [],
    '<script type="application/json">{"cut": ': [],
    "<p>nothing</p>": None,
}

SELECTOR_CASES = {
    "<div id=seasonlist><div><option value=a></div><option value='b'></div><option>": [
        "a",
        "b",
    ],
    '<DIV class="x" ID="seasonlist"><OPTION data-value="x" VALUE=" a>b "><option><option value>': [
        " a>b ",
        "",
        "",
    ],
    '<div id="seasonlist"></div><div id="seasonlist"><option value="later"></div>': [],
    '<div id="seasonlist"><!-- </div><option value="x"> --><option value="a">': ["a"],
    '<div id="seasonlist"><script>"</div>"</script><optional value="x"><option value="a">': [
        "a"
    ],
    '<div id="seasonlist"><option value="a"><option value="cut > off': ["a"],
    '<div id="seasonlist-old"><option value="a"></div>': None,
    '<!-- <div id="seasonlist"> --><option value="a">': None,
}

ENTITY_CASES = {
    "a&amp;b&#39;&#x27;&eacute;&#128512;": "a&b''é😀",
    "&amp;amp;": "&amp;",
    "?a=1&copy=2&unknown;&": "?a=1&copy=2&unknown;&",
    "&#0;&#xD800;&#1114112;": "���",
    "": "",
}

JSONP_CASES = {
    'c.b({"a": "x)"})': '{"a": "x)"}',
    "/**/ c.b(1) ;\n": "1",
    "c.b(c.b(1))": "c.b(1)",
    "cxb(1)": None,
    "c.b(1) and more": None,
    "c.b(1": None,
}


def test_script_extraction_matches_browser_parsing(spark):
    actual = evaluate(
        spark, markup.extract_script_contents("text", "application/json"), SCRIPT_CASES
    )
    assert dict(zip(SCRIPT_CASES, actual)) == SCRIPT_CASES


def test_options_are_extracted_only_from_first_selector(spark):
    actual = evaluate(
        spark, markup.extract_option_values("text", "seasonlist"), SELECTOR_CASES
    )
    assert dict(zip(SELECTOR_CASES, actual)) == SELECTOR_CASES


def test_entities_are_decoded_once(spark):
    assert evaluate(spark, markup.decode_entities("text"), ENTITY_CASES) == list(
        ENTITY_CASES.values()
    )


def test_jsonp_callback_is_matched_literally(spark):
    assert evaluate(
        spark, markup.extract_jsonp_payload("text", lit("c.b")), JSONP_CASES
    ) == list(JSONP_CASES.values())


def test_large_pages_are_parsed_completely(spark):
    filler = f"<!--{'x' * 500_000}--><a {'b=c ' * 20_000}><script>{'1<2;' * 200_000}</script>"
    page = f"{filler}<div {'b=c ' * 20_000} id=seasonlist>{'<option value=a>' * 5000}"
    assert evaluate(
        spark, size(markup.extract_option_values("text", "seasonlist")), [page]
    ) == [5000]


def test_merged_scripts_preserve_original_json_values(spark, tmp_path):
    scripts = [
        {"v": [1], "keep": "27", "swap": {"a": 1}},
        {"other": 1},
        {"v": 'é"', "swap": [75.0, None], 'q"': None},
    ]
    page = "".join(
        f'<script type="application/json">{json.dumps(s)}</script>' for s in scripts
    )
    tables = write_tables(
        tmp_path, raw_responses=[(1, "sw", "k", None, "v", None, page, day(0))]
    )
    [row] = records(downloads.extract_embedded_json(spark, tables))
    assert (row["scripts"], row["topKeys"], row["items"]) == (2, 'keep,q",swap,v', None)
    assert to_canonical_json(row["payload"]) == json.dumps(
        scripts[0] | scripts[2], sort_keys=True
    )


@pytest.fixture(params=["odd_tables", "small_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def to_canonical_json(payload) -> str:
    return json.dumps(
        json.loads(payload) if isinstance(payload, str) else payload, sort_keys=True
    )


def test_embedded_json(spark, tables):
    expected = []
    for response in brute_force.responses(tables):
        method, payload, items = brute_force.extract_response(response)
        if method == "embedded":
            num_scripts = len(brute_force.find_matching_scripts(response))
            keys = ",".join(sorted(payload))
            expected.append(
                (
                    response["response_id"],
                    num_scripts,
                    keys,
                    items,
                    to_canonical_json(payload),
                )
            )
    actual = rows(downloads.extract_embedded_json(spark, tables))
    assert expected
    assert_same_rows(
        [(*row[:-1], to_canonical_json(row[-1])) for row in actual], expected
    )


def test_season_links(spark, tables):
    expected = [
        (response["response_id"], position, link)
        for response in brute_force.responses(tables)
        for position, link in enumerate(
            brute_force.PageParser(response["body"]).links, start=1
        )
        if response["var_name"] is not None
    ]
    assert expected
    assert_same_rows(rows(downloads.extract_season_links(spark, tables)), expected)


def test_jsonp(spark, tables):
    expected = [
        (
            response["response_id"],
            response["var_name"],
            len(items),
            to_canonical_json({response["var_name"]: items}),
        )
        for response in brute_force.responses(tables)
        if (items := brute_force.parse_jsonp_list(response)) is not None
    ]
    actual = rows(downloads.unwrap_jsonp(spark, tables))
    assert expected
    assert_same_rows(
        [(*row[:-1], to_canonical_json(row[-1])) for row in actual], expected
    )


def test_every_response_is_accepted_or_quarantined(spark, tables, tmp_path):
    actual = records(downloads.extract_payloads(spark, tables, tmp_path))
    responses = {
        response["response_id"]: response for response in brute_force.responses(tables)
    }
    assert sorted(row["responseId"] for row in actual) == sorted(responses)
    rejected = []
    for row in actual:
        response = responses[row["responseId"]]
        is_verbatim = row["method"] in ("passthrough", "rejected")
        payload = row["payload"] if is_verbatim else json.loads(row["payload"])
        assert (row["method"], payload, row["items"]) == brute_force.extract_response(
            response
        )
        assert (row["error"] is None) == (payload is not None)
        if payload is None:
            rejected.append(
                (
                    row["responseId"],
                    "no_payload" if response["body"] else "empty",
                    response["body"],
                )
            )
    quarantine_df = read_table(spark, f"{tmp_path}/payloads").where(
        "outcome = 'rejected'"
    )
    assert_same_rows(rows(quarantine_df, "responseId", "error", "body"), rejected)


def get_downloaded_payloads(tables: str, var_name: str) -> list[tuple[int, dict]]:
    accepted = brute_force.accepted_downloads(tables)
    return sorted(
        (row["response_id"], row["payload"])
        for row in accepted
        if row["var_name"] == var_name
    )


def test_downloaded_catalogues_are_unnested_deduplicated_and_translated(spark, tables):
    entries = [
        (
            response_id,
            *map(
                as_text,
                (
                    get_path(comp, "id"),
                    get_path(comp, "name"),
                    get_path(country, "name"),
                ),
            ),
        )
        for response_id, payload in get_downloaded_payloads(tables, "continents")
        for continent in get_list_at_path(payload, "continents") or []
        for country in get_list_at_path(continent, "countries") or []
        for comp in get_list_at_path(country, "comps") or []
    ]
    columns = ("responseId", "leagueId", "sourceName", "country")
    assert entries
    assert_same_rows(rows(steps.unnest_sw_catalog(spark, tables), *columns), entries)

    deduped = {entry[1]: entry for entry in reversed(entries) if entry[1] is not None}
    assert_same_rows(
        rows(steps.dedupe_leagues(spark, tables), *columns), list(deduped.values())
    )

    league_ids = {
        (row["sw_name"], row["country_name"]): row["league"]
        for row in read_rows(tables, "league_registry")
    }
    translated = [
        (*entry, None if None in entry[2:] else league_ids.get(entry[2:]))
        for entry in entries
    ]
    assert_same_rows(rows(steps.translate_league(spark, tables)), translated)


def test_downloaded_season_links_are_unnested_and_parsed(spark, tables):
    links = [
        (response_id, as_text(link))
        for response_id, payload in get_downloaded_payloads(
            tables, "allAvailableSeasons"
        )
        for link in get_list_at_path(payload, "allAvailableSeasons") or []
        if link is not None
    ]
    assert_same_rows(rows(steps.unnest_seasons(spark, tables)), links)

    def parse_link(link: str) -> tuple:
        match = re.search(r"-((?:\d{4}-)?(\d{4}))/(\w+)/", link)
        return (match[3], match[1], int(match[2])) if match else (None, None, None)

    parsed = rows(
        steps.parse_season_url(spark, tables),
        "responseId",
        "seasonId",
        "season",
        "year",
    )
    assert_same_rows(
        parsed, [(response_id, *parse_link(link)) for response_id, link in links]
    )
