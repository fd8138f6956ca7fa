"""Column expressions that derive names, kick-off times, scores and season labels from feed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_date,
)

from pitchframe.functions.values import (
    ColumnOrName,
    parse_iso_date,
    as_feed_date,
    as_int,
    as_timestamp,
    to_column,
    utc_date,
)

FM_SITE = "https://fm.example"
KICKOFF_PATTERNS = ("d MMM yyyy HH:mm",)

# Status values that mark a match as completed, by feed.
COMPLETED_STATUSES = {"fm": ("FT", "AET", "Pen"), "sw": ("Played",)}

# Patterns that extract the season id and label from an sw season URL.
_SEASON_ID_PATTERN = r"/soccer/.*\d{4}/(.*)/[a-z]+"
_SEASON_LABEL_PATTERN = r"\b\d{4}(-\d{4})?\b"


def is_completed(status: ColumnOrName, feed: str) -> Column:
    """Return whether the status marks a completed match, or null if the status is null."""
    if feed not in COMPLETED_STATUSES:
        raise ValueError(
            f"Unknown feed {feed!r}; expected one of {sorted(COMPLETED_STATUSES)}."
        )
    return to_column(status).isin(*COMPLETED_STATUSES[feed])


def game_id(kickoff: ColumnOrName, home: ColumnOrName, away: ColumnOrName) -> Column:
    """Build `YYYY-MM-DD home-away`, or `home-away` with no kick-off. Null if a team is null."""
    date_prefix = concat(utc_date(kickoff).cast("string"), lit(" "))
    return concat(coalesce(date_prefix, lit("")), home, lit("-"), away)


def match_description(date: ColumnOrName, description: ColumnOrName) -> Column:
    """Build `YYYY-MM-DD description` from a date or an sw feed date string."""
    match_date = as_feed_date(to_column(date).cast("string"))
    return concat(match_date.cast("string"), lit(" "), description)


def parse_kickoff(
    text: ColumnOrName, patterns: Sequence[str] = KICKOFF_PATTERNS
) -> Column:
    """Parse ISO 8601 or one of `patterns`, defaulting to UTC. A bare ISO date becomes midnight."""
    utc_text = concat(text, lit(" Z"))
    fallbacks = [
        try_to_timestamp(utc_text, lit(f"{pattern} X")) for pattern in patterns
    ]
    midnight = timestamp_seconds(unix_date(parse_iso_date(text)).cast("long") * 86400)
    return coalesce(as_timestamp(text), *fallbacks, midnight)


def split_score(text: ColumnOrName) -> tuple[Column, Column]:
    """Split a score such as `2 - 1` into home and away goals. Non-integer parts become null."""
    parts = split(text, "-")
    return as_int(get(parts, 0)), as_int(get(parts, 1))


def season_label(season_id: ColumnOrName) -> Column:
    """Convert a season id such as `2023/2024` to the label `2023-2024`."""
    return translate(season_id, "/", "-")


def season_end_year(season: ColumnOrName) -> Column:
    """Extract the end year from a season label."""
    return as_int(regexp_substr(season, lit(r"\d{4}\z")))


def parse_season_url(link: ColumnOrName) -> dict[str, Column]:
    """Parse an sw season link into its results `url`, seasonId, season and end year."""
    url = replace(link, lit("fixtures"), lit("results"))
    season = regexp_substr(url, lit(_SEASON_LABEL_PATTERN))
    return {
        "url": url,
        "seasonId": get(regexp_extract_all(url, lit(_SEASON_ID_PATTERN)), 0),
        "season": season,
        "year": season_end_year(season),
    }


def qualified_league_name(country_code: ColumnOrName, name: ColumnOrName) -> Column:
    """`AVL-Crown League`: the form under which the registry knows an fm league."""
    return concat(country_code, lit("-"), name)


def site_url(path: ColumnOrName, site: str = FM_SITE) -> Column:
    """Build an absolute URL from a path on the feed's site."""
    return concat(lit(site), path)


def season_url(league_url: ColumnOrName, season_id: ColumnOrName) -> Column:
    """Build the URL of an fm league's season page. `season_id` is not URL-encoded."""
    return concat(league_url, lit("?season="), season_id)
