"""Canonical league ids and team names, and filters for league and season selections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    try_variant_get,
)

from pitchframe.functions.documents import ANY, map_of, read_json
from pitchframe.operators.landings import keep_latest

Selection = str | int | Iterable[str | int] | None

# Country join keys for each matching level: (catalog column, registry column).
_COUNTRY_COLUMNS = {
    "name": ("country", "countryName"),
    "code": ("leagueRegion", "countryCode"),
}


def league_registry(wide_df: DataFrame, feed: str | None = None) -> DataFrame:
    """Unpivot the registry to one row per league and feed that names it, for one feed or all.

    Each `{feed}Name` column of the wide registry is a feed, so adding a feed means adding a column.
    """
    metadata_cols = ["countryName", "countryCode", "eventsFrom"]
    feed_cols = [
        name
        for name in wide_df.columns
        if name.endswith("Name") and name not in metadata_cols
    ]
    feeds = {name: name.removesuffix("Name") for name in feed_cols}
    if feed not in (None, *feeds.values()):
        raise ValueError(
            f"Unknown feed {feed!r}; the registry has {sorted(feeds.values())}."
        )
    selected_feeds = [feed] if feed else list(feeds.values())
    long_df = wide_df.withColumnsRenamed(feeds).unpivot(
        ["league", *metadata_cols], selected_feeds, "feed", "sourceName"
    )
    return long_df.where("sourceName IS NOT NULL").select(
        "league", "feed", "sourceName", *metadata_cols
    )


def collect_league_ids(registry: DataFrame) -> list[str]:
    """Collect the sorted, distinct league ids. The registry is small and manually maintained."""
    return sorted({league for (league,) in registry.select("league").collect()})


def normalize_selection(selection: Selection) -> list[str] | None:
    """Convert one or more values to a list of distinct strings. None (select all) stays None."""
    if selection is None:
        return None
    values = [selection] if isinstance(selection, str | int) else selection
    return list(dict.fromkeys(map(str, values)))


def validate_leagues(registry: DataFrame, leagues: Selection) -> list[str] | None:
    """Normalize the selection, raising ValueError if it is empty or has an unregistered league."""
    selected = normalize_selection(leagues)
    if selected is None:
        return None
    valid = collect_league_ids(registry)
    unknown = [league for league in selected if league not in valid]
    if unknown or not selected:
        message = f"Unknown leagues {unknown}" if unknown else "No league was chosen"
        raise ValueError(f"{message}. Choose among: {', '.join(valid)}.")
    return selected


def select_leagues(
    df: DataFrame, registry: DataFrame, leagues: Selection = None
) -> DataFrame:
    """Filter to exactly the selected leagues, defaulting to all leagues in the registry."""
    selected = validate_leagues(registry, leagues)
    if selected is None:
        return df.join(registry, "league", "left_semi")
    return df.where(col("league").isin(selected))


def select_seasons(df: DataFrame, seasons: Selection = None) -> DataFrame:
    """Filter to `seasons` by exact label: 2024 selects `2024`, not `2024-2025`."""
    selected = normalize_selection(seasons)
    return df if selected is None else df.where(col("season").isin(selected))


def translate_league(
    catalog: DataFrame,
    registry: DataFrame,
    name_col: str = "sourceName",
    level: str = "name",
) -> DataFrame:
    """Set `league` to the canonical id where both name and country match, otherwise to null.

    The country disambiguates leagues with the same name. Level `name` joins on the `country`
    column, and level `code` on `leagueRegion`.
    """
    if level not in _COUNTRY_COLUMNS:
        raise ValueError(
            f"Unknown level {level!r}; expected one of {sorted(_COUNTRY_COLUMNS)}."
        )
    catalog_col, registry_col = _COUNTRY_COLUMNS[level]
    lookup = registry.select("league", "sourceName", registry_col).toDF(
        "_league", "_name", "_country"
    )
    join_condition = expr(f"`{name_col}` = _name AND {catalog_col} = _country")
    translated = catalog.join(lookup, join_condition, "left").withColumn(
        "league", expr("_league")
    )
    return translated.drop(*lookup.columns)


def build_team_alias_lookup(alias_files: DataFrame) -> DataFrame:
    """Invert documents of the form `{team: [alias, ...]}` into (alias, team) rows.

    An alias listed under several teams maps to the last one, ordered by file and then by position.
    """
    entries = read_json("body", "", map_of(ANY))
    teams = alias_files.select(
        "fileId", posexplode(entries).alias("place", "team", "aliases")
    )
    exploded = teams.withColumn(
        "alias", explode(try_variant_get("aliases", "$", "array<string>"))
    )
    latest = keep_latest(
        exploded.where("alias IS NOT NULL"), ["alias"], ["fileId", "place"]
    )
    return latest.select("alias", "team")


def normalize_teams(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map home and away teams to canonical names by exact alias match, without chaining aliases."""
    lookup = aliases.select("alias", "team").toDF("_alias", "_team")
    for team_col in ("homeTeam", "awayTeam"):
        joined = matches.join(lookup, expr(f"{team_col} = _alias"), "left")
        matches = joined.withColumn(team_col, coalesce("_team", team_col)).drop(
            "_alias", "_team"
        )
    return matches
