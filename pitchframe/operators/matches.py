"""Narrow transformations that pivot, unnest and filter match rows. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    replace,
    struct,
    transform,
    try_element_at,
)

from pitchframe.functions.matches import is_completed
from pitchframe.functions.values import as_int, as_timestamp
from pitchframe.operators.registry import Selection, normalize_selection
from pitchframe.operators.reshape import Field, conform_columns, unnest

# Columns shared by the match tables of both feeds.
CORE_COLUMNS = (
    *("league", "leagueId", "season", "seasonId"),
    *("match", "matchId", "matchRound", "matchDate", "matchStatus"),
    *("homeTeam", "homeTeamId", "awayTeam", "awayTeamId"),
    *("scoreHomeFullTime", "scoreAwayFullTime", "url"),
)

SIDES = ("home", "away")

# Contestant fields, keyed by the column name suffix that follows `home` or `away`.
CONTESTANT_FIELDS = {
    "Team": Field("name"),
    "TeamId": Field("id"),
    "TeamShort": Field("shortName"),
    "TeamOfficial": Field("officialName"),
    "TeamCode": Field("code"),
    "TeamCountryName": Field("country.name"),
}

PERIOD_FIELDS = {
    "startTime": Field("start", as_timestamp),
    "endTime": Field("end", as_timestamp),
    "lengthMin": Field("lengthMin", as_int),
    "lengthSec": Field("lengthSec", as_int),
}

REVIEW_FIELDS = {
    "matchPeriod": Field("periodId", as_int),
    "matchTimestamp": Field("timeMinSec"),
    "optaEventId": Field("optaEventId"),
    "optaEventUnderReviewId": Field("optaEventUnderReviewId"),
    "player": Field("playerName"),
    "playerId": Field("playerId"),
    "type": Field("type"),
    "decision": Field("decision"),
    "outcome": Field("outcome"),
    "teamId": Field("contestantId"),
}

# Maps each type of official in the sw feed to its column prefix.
OFFICIAL_ROLES = {
    "Main": "refMain",
    "Assistant referee 1": "refAss1",
    "Assistant referee 2": "refAss2",
    "Fourth official": "refFourth",
    "Video Assistant Referee": "refVar",
    "Assistant VAR Official": "refAssVar",
}
OFFICIAL_DETAILS = ("id", "firstName", "lastName")


def add_camel_case_prefix(prefix: str, name: str) -> str:
    """Prefix a camelCase name, e.g. `refMain` and `firstName` become `refMainFirstName`."""
    return prefix + name[0].upper() + name[1:]


def split_contestants(
    matches: DataFrame, fields: Mapping[str, Field] = CONTESTANT_FIELDS
) -> DataFrame:
    """Add home and away columns from the first two `contestants`. A missing side yields nulls."""
    columns = {
        side + name: field.of(f"get(contestants, {index})")
        for index, side in enumerate(SIDES)
        for name, field in fields.items()
    }
    return matches.withColumns(columns)


def pivot_periods(matches: DataFrame, num_periods: int = 4) -> DataFrame:
    """Add `matchPeriod{n}...` columns for the first `num_periods` periods, numbered by position."""
    columns = {
        add_camel_case_prefix(f"matchPeriod{index + 1}", name): field.of(
            f"get(periods, {index})"
        )
        for index in range(num_periods)
        for name, field in PERIOD_FIELDS.items()
    }
    return matches.withColumns(columns)


def unnest_periods(matches: DataFrame) -> DataFrame:
    """Explode all of a match's `periods` into one row each, with its `position`."""
    return conform_columns(unnest(matches, "periods", "record"), PERIOD_FIELDS).drop(
        "periods"
    )


def pivot_officials(
    matches: DataFrame, roles: Mapping[str, str] = OFFICIAL_ROLES
) -> DataFrame:
    """Pivot the `officials` array into `{role}Id`, `{role}FirstName` and `{role}LastName` columns.

    If a role appears more than once, each field takes its last non-null value.
    """
    details = {
        add_camel_case_prefix(role, detail): _last_non_null_detail(f"'{role}'", detail)
        for role in roles.values()
        for detail in OFFICIAL_DETAILS
    }
    return _with_roles(matches, roles).withColumns(details).drop("_officials")


def unnest_officials(
    matches: DataFrame, roles: Mapping[str, str] = OFFICIAL_ROLES
) -> DataFrame:
    """Return one row per match and role. Types not in `roles` become roles with spaces removed."""
    exploded_role = explode(array_distinct("_officials.role"))
    names = ("officialId", "firstName", "lastName")
    details = {
        name: _last_non_null_detail("role", detail)
        for name, detail in zip(names, OFFICIAL_DETAILS)
    }
    by_role = _with_roles(matches, roles).withColumn("role", exploded_role)
    return by_role.withColumns(details).drop("officials", "_officials")


def flag_var(matches: DataFrame) -> DataFrame:
    """Add `matchVar`, indicating whether the feed reports a video assistant referee (VAR).

    The flag is true if `varFlag`, `reviews` or the assistant VAR official's ID is non-null, so
    `"0"` and an empty array both count.
    """
    has_var_sql = (
        "varFlag IS NOT NULL OR reviews IS NOT NULL OR refAssVarId IS NOT NULL"
    )
    return matches.withColumn("matchVar", expr(has_var_sql))


def unnest_var(matches: DataFrame) -> DataFrame:
    """Explode `reviews` into one row per VAR review.

    A match with `matchVar` set and null `reviews` yields one row with null review fields. An empty
    array yields no rows.
    """
    exploded_review = expr(
        "explode(coalesce(reviews, if(matchVar, array(NULL), NULL))) AS record"
    )
    return conform_columns(matches.select("*", exploded_review), REVIEW_FIELDS).drop(
        "reviews", "matchVar"
    )


def truncate_games(matches: DataFrame) -> DataFrame:
    """Select the core columns of a match table. Raise ValueError if any are missing."""
    missing = [name for name in CORE_COLUMNS if name not in matches.columns]
    if missing:
        raise ValueError(f"The match table lacks the core columns {missing}.")
    return matches.select(*CORE_COLUMNS)


def filter_completed_matches(matches: DataFrame, feed: str) -> DataFrame:
    """Keep completed matches, according to the status values used by `feed`."""
    return matches.where(is_completed("matchStatus", feed))


def filter_by_team(matches: DataFrame, teams: Selection) -> DataFrame:
    """Keep matches whose home or away team is in `teams`. None keeps all matches."""
    selected_teams = normalize_selection(teams)
    if selected_teams is None:
        return matches
    return matches.where(
        col("homeTeam").isin(selected_teams) | col("awayTeam").isin(selected_teams)
    )


def _with_roles(matches: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    role_map = create_map(*(lit(text) for pair in roles.items() for text in pair))

    def with_role(official: Column) -> Column:
        raw_type = coalesce(official["type"], lit(""))
        role = coalesce(try_element_at(role_map, raw_type), replace(raw_type, lit(" ")))
        return struct(role.alias("role"), official.alias("person"))

    return matches.withColumn("_officials", transform("officials", with_role))


def _last_non_null_detail(role_sql: str, detail: str) -> Column:
    filter_sql = f"filter(_officials, o -> o.role = {role_sql} AND o.person.{detail} IS NOT NULL)"
    return expr(f"try_element_at({filter_sql}, -1).person.{detail}")
