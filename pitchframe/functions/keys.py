"""Build and parse file keys: payload paths relative to the feed's folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnotnull,
    left,
    length,
    lit,
    regexp_substr,
    replace,
    substr,
    substring,
    substring_index,
    try_to_date,
    when,
)

from pitchframe.functions.values import (
    DATE_PATTERN,
    ColumnOrName,
    to_column,
    matches_pattern,
)

CATALOG_KEYS = {"fm": "allLeagues.json", "sw": "leagues.json"}

# Folder and suffix for each non-catalogue payload kind. The .html files also contain JSON.
KEY_FORMATS = {
    "league": ("leagues/", ".json"),
    "season": ("seasons/", ".html"),
    "match": ("matches/", ".html"),
    "events": ("events/", ".html"),
}

_EVENT_KEY_PATTERN = rf"(?s)events/[^_]+_{DATE_PATTERN} .*_[^_]+\.html"


def payload_key(kind: str, *parts: ColumnOrName) -> Column:
    """Build a payload's file key, or return null if any part is null.

    The parts are (league) for a league, (league, season) for a season and
    (league, season, matchId) for a match. For events see `event_key`.
    """
    if kind not in KEY_FORMATS:
        raise ValueError(
            f"Unknown payload kind {kind!r}; expected one of {sorted(KEY_FORMATS)}."
        )
    folder, suffix = KEY_FORMATS[kind]
    delimited_parts = [token for part in parts for token in (lit("_"), part)][1:]
    return concat(lit(folder), *delimited_parts, lit(suffix))


def event_key(
    league: ColumnOrName,
    date: ColumnOrName,
    match: ColumnOrName,
    match_id: ColumnOrName,
) -> Column:
    """Build `events/{league}_{date} {match}_{matchId}.html`, or return null if any part is null."""
    title = concat(to_column(date).cast("string"), lit(" "), sanitize_match_name(match))
    return payload_key("events", league, title, match_id)


def sanitize_match_name(match: ColumnOrName) -> Column:
    """Remove slashes from a match name for use in a file name."""
    return replace(match, lit("/"))


def parse_event_key(key: ColumnOrName) -> dict[str, Column]:
    """Parse an event file key into league, match, matchId and matchDate (all null if malformed).

    The league ends at the first underscore and the id starts after the last, so match names may
    contain underscores and a league id is never confused with a longer one that starts with it.
    """
    head = substring_index(key, "_", 1)
    tail = substring_index(key, "_", -1)
    title = substr(key, length(head) + 2, length(key) - length(head) - length(tail) - 2)
    date = when(
        matches_pattern(key, _EVENT_KEY_PATTERN), try_to_date(substring(title, 1, 10))
    )
    parts = {
        "league": substr(head, lit(len("events/") + 1)),
        "match": substr(title, lit(len("YYYY-MM-DD ") + 1)),
        "matchId": left(tail, length(tail) - len(".html")),
    }
    is_valid = isnotnull(date)
    return {
        **{name: when(is_valid, part) for name, part in parts.items()},
        "matchDate": date,
    }


def payload_kind(key: ColumnOrName) -> Column:
    """Classify a key by format as `catalog`, `league`, `season`, `match`, `events` or `other`."""
    key = to_column(key)
    kind = when(key.isin(*CATALOG_KEYS.values()), "catalog")
    for name, (folder, suffix) in KEY_FORMATS.items():
        kind = kind.when(key.like(f"{folder}%{suffix}"), name)
    return kind.otherwise("other")


def league_from_key(key: ColumnOrName) -> Column:
    """Extract the league prefix from a season, match or event file key; return null if absent."""
    return regexp_substr(key, lit(r"(?<=/)[^_/]{1,60}(?=_)"))
