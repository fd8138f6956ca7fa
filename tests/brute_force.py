"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

from pitchframe.plans.definitions import build_standalone_query
from tests.builders import read_rows

PROFILES_SQL = build_standalone_query("""
    SELECT playerId, count(*) AS actions, avg(x / 100) AS meanX,
        avg((typeId = 1)::INT) AS passShare,
        avg((typeId IN (2, 3))::INT) AS defenceShare, avg((typeId IN (4, 5))::INT) AS shotShare
    FROM clean_events WHERE typeId BETWEEN 1 AND 5 AND x IS NOT NULL AND playerId IS NOT NULL
    GROUP BY playerId HAVING count(*) >= 10""")

_JSONP_LISTS = {"allMatches": ["match"], "allEvents": ["liveData", "event"]}


def load_json(text: str | None):
    """Parse strict JSON, returning None if the text is missing or malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def get_path(value, *path):
    """Return the value at a nested key path, or None if it is missing."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_list_at_path(value, *path) -> list | None:
    """Return the value at a nested key path if it is a list, otherwise None."""
    result = get_path(value, *path)
    return result if isinstance(result, list) else None


def as_text(value) -> str | None:
    """Serialize a JSON value the way the jobs read it into a string column."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


class PageParser(HTMLParser):
    """Collect a page's closed JSON script elements and the options of its first season selector."""

    def __init__(self, html: str | None):
        super().__init__()
        self.scripts, self.links = [], []
        self._script, self._depth = None, None
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if tag == "script" and attributes.get("type") == "application/json":
            self._script = ""
        elif tag == "div" and self._depth:
            self._depth += 1
        elif (
            tag == "div"
            and self._depth is None
            and attributes.get("id") == "seasonlist"
        ):
            self._depth = 1
        elif tag == "option" and self._depth:
            self.links.append(attributes.get("value") or "")

    def handle_data(self, data):
        if self._script is not None:
            self._script += data

    def handle_endtag(self, tag):
        if tag == "script" and self._script is not None:
            self.scripts.append(self._script)
            self._script = None
        elif tag == "div" and self._depth:
            self._depth -= 1


def responses(data_dir: str) -> list[dict]:
    """Return the raw responses, deduplicated by `response_id`."""
    return list(
        {
            row["response_id"]: row for row in read_rows(data_dir, "raw_responses")
        }.values()
    )


def find_matching_scripts(response: dict) -> list[dict]:
    parsed = map(load_json, PageParser(response["body"]).scripts)
    return [
        value
        for value in parsed
        if isinstance(value, dict) and response["var_name"] in value
    ]


def parse_jsonp_list(response: dict) -> list | None:
    callback_pattern = re.escape(response["callback"] or "")
    match = re.search(
        rf"(?s){callback_pattern}\((.*)\)[\s;]*\Z", response["body"] or ""
    )
    if not match or response["var_name"] not in _JSONP_LISTS:
        return None
    return get_list_at_path(load_json(match[1]), *_JSONP_LISTS[response["var_name"]])


def extract_response(response: dict) -> tuple[str, object, int | None]:
    """Return the extraction method, payload and item count for a response."""
    name = response["var_name"]
    if name is None:
        body = response["body"] or None
        return "passthrough" if body else "rejected", body, None
    if scripts := find_matching_scripts(response):
        merged = {key: value for script in scripts for key, value in script.items()}
        return (
            "embedded",
            merged,
            len(merged[name]) if isinstance(merged[name], list) else None,
        )
    if links := PageParser(response["body"]).links:
        return "links", {name: links}, len(links)
    if (items := parse_jsonp_list(response)) is not None:
        return "jsonp", {name: items}, len(items)
    return "rejected", None, None


def accepted_downloads(data_dir: str) -> list[dict]:
    """Return the accepted responses with their `payload`, oldest first."""
    ordered = sorted(
        responses(data_dir), key=lambda row: (row["fetched_at"], row["response_id"])
    )
    extracted = (row | {"payload": extract_response(row)[1]} for row in ordered)
    return [row for row in extracted if row["payload"] is not None]
