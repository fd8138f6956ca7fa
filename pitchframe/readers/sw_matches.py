"""Source field mappings and parsing for the sw match table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from pitchframe.functions.documents import TEXT, array_of
from pitchframe.functions.values import as_feed_date, as_int
from pitchframe.operators.matches import (
    CONTESTANT_FIELDS,
    OFFICIAL_DETAILS,
    OFFICIAL_ROLES,
    PERIOD_FIELDS,
    REVIEW_FIELDS,
    SIDES,
    flag_var,
    pivot_officials,
    pivot_periods,
    add_camel_case_prefix,
    split_contestants,
)
from pitchframe.operators.reshape import (
    Field,
    conform_columns,
    build_record_schema,
    unnest_records,
)

MATCH_LIST = "allMatches"

# Maps each score column suffix to the feed's name for that score type.
SCORE_KINDS = {
    "FullTime": "ft",
    "HalfTime": "ht",
    "Total": "total",
    "Aggregate": "aggregate",
    "ExtraTime": "et",
    "Penalty": "pen",
}

# The feed has both `var` and `VAR`, which collide because Spark names are case-insensitive.
_JSON_NAMES = {"reviews": "VAR"}

_DETAILS_PATH = "liveData.matchDetails"
_EXTRA_DETAILS_PATHS = {
    "path": "liveData.matchDetailsExtra",
    "fallback": "matchInfo.matchDetailsExtra",
}


def _array_schema(fields: Mapping[str, Field]) -> ArrayType:
    return ArrayType(build_record_schema(fields.values()))


MATCH_FIELDS = {
    "leagueFormat": Field("matchInfo.competition.competitionFormat"),
    "match": Field("matchInfo.description"),
    "matchId": Field("matchInfo.id"),
    "matchStatus": Field(f"{_DETAILS_PATH}.matchStatus"),
    "matchDate": Field("matchInfo.date", as_feed_date),
    "matchTime": Field("matchInfo.time"),
    "matchRound": Field("matchInfo.week"),
    "matchWinner": Field(f"{_DETAILS_PATH}.winner"),
    "matchAttendance": Field(**_EXTRA_DETAILS_PATHS, member="attendance", read=as_int),
    "matchPeriods": Field("matchInfo.numberOfPeriods", as_int),
    "matchPeriodLength": Field("matchInfo.periodLength", as_int),
    "matchLengthMin": Field(f"{_DETAILS_PATH}.matchLengthMin", as_int),
    "matchLengthSec": Field(f"{_DETAILS_PATH}.matchLengthSec", as_int),
    "seasonStartDate": Field("matchInfo.tournamentCalendar.startDate", as_feed_date),
    "seasonEndDate": Field("matchInfo.tournamentCalendar.endDate", as_feed_date),
    "stage": Field("matchInfo.stage.name"),
    "stageId": Field("matchInfo.stage.id"),
    "stageFormatId": Field("matchInfo.stage.formatId"),
    "stageStartDate": Field("matchInfo.stage.startDate", as_feed_date),
    "stageEndDate": Field("matchInfo.stage.endDate", as_feed_date),
    "stageGroup": Field("matchInfo.series.name"),
    "venue": Field("matchInfo.venue.longName"),
    "venueId": Field("matchInfo.venue.id"),
    "venueShortName": Field("matchInfo.venue.shortName"),
    "venueNeutral": Field("matchInfo.venue.neutral"),
    "matchRelatedMatchId": Field(f"{_DETAILS_PATH}.relatedMatchId"),
    "matchLeg": Field(f"{_DETAILS_PATH}.leg"),
    "matchOvertimeLength": Field("matchInfo.overtimeLength", as_int),
    "matchAggregateWinnerId": Field(f"{_DETAILS_PATH}.aggregateWinnerId"),
    **{
        add_camel_case_prefix("score", side)
        + kind: Field(f"{_DETAILS_PATH}.scores.{name}.{side}", as_int)
        for kind, name in SCORE_KINDS.items()
        for side in SIDES
    },
    "periods": Field(f"{_DETAILS_PATH}.period", shape=_array_schema(PERIOD_FIELDS)),
    "officials": Field(
        **_EXTRA_DETAILS_PATHS,
        member="matchOfficial",
        shape=array_of(type=TEXT, **dict.fromkeys(OFFICIAL_DETAILS, TEXT)),
    ),
    "varFlag": Field("matchInfo.var", fallback="liveData.var"),
    "reviews": Field(
        "liveData.reviews",
        fallback="matchInfo.reviews",
        shape=_array_schema(REVIEW_FIELDS),
    ),
}


def _period_columns(*periods: int) -> list[str]:
    return [
        add_camel_case_prefix(f"matchPeriod{n}", name)
        for n in periods
        for name in PERIOD_FIELDS
    ]


def _scores(*kinds: str) -> list[str]:
    return [
        add_camel_case_prefix("score", side) + kind for kind in kinds for side in SIDES
    ]


_OFFICIAL_COLUMNS = [
    add_camel_case_prefix(role, detail)
    for role in OFFICIAL_ROLES.values()
    for detail in OFFICIAL_DETAILS
]

# The columns of the wide match table, in order.
WIDE_COLUMNS = (
    *("league", "leagueId", "leagueFormat"),
    *(
        "match",
        "matchId",
        "matchStatus",
        "matchDate",
        "matchTime",
        "matchRound",
        "matchWinner",
    ),
    *("matchVar", "matchAttendance"),
    *("matchPeriods", "matchPeriodLength", "matchLengthMin", "matchLengthSec"),
    *_period_columns(1, 2),
    *("season", "seasonId", "seasonStartDate", "seasonEndDate"),
    *(
        "stage",
        "stageId",
        "stageFormatId",
        "stageStartDate",
        "stageEndDate",
        "stageGroup",
    ),
    *("venue", "venueId", "venueShortName", "venueNeutral"),
    *(side + name for side in SIDES for name in CONTESTANT_FIELDS),
    *_scores("FullTime", "HalfTime", "Total"),
    *("matchRelatedMatchId", "matchLeg", "matchOvertimeLength"),
    *_period_columns(3, 4),
    "matchAggregateWinnerId",
    *_scores("Aggregate", "ExtraTime", "Penalty"),
    *_OFFICIAL_COLUMNS,
    "url",
)


def parse_matches(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each page's `body` into one row per match record, with exactly `columns`.

    `columns` may include any of `WIDE_COLUMNS` and `MATCH_FIELDS`, the record's `position`, and
    columns of `pages`. Spark cannot prune a JSON schema through an explode, and parsing dominates
    the cost, so the schema is pruned here to the required fields.
    """
    required = set(columns)
    if "matchVar" in required:
        required |= {"varFlag", "reviews", "refAssVarId"}
    team_fields = {
        name: field
        for name, field in CONTESTANT_FIELDS.items()
        if any(side + name in required for side in SIDES)
    }
    needs_officials = not required.isdisjoint(_OFFICIAL_COLUMNS)
    needs_periods = not required.isdisjoint(_period_columns(1, 2, 3, 4))
    needs_array = {"officials": needs_officials, "periods": needs_periods}

    fields = {
        name: field
        for name, field in MATCH_FIELDS.items()
        if name in required or needs_array.get(name)
    }
    if team_fields:
        fields["contestants"] = Field(
            "matchInfo.contestant", shape=_array_schema(team_fields)
        )
    records = unnest_records(
        pages, MATCH_LIST, build_record_schema(fields.values()), _JSON_NAMES
    )
    matches = conform_columns(records, fields)
    if team_fields:
        matches = split_contestants(matches, team_fields)
    if needs_periods:
        matches = pivot_periods(matches)
    if needs_officials:
        matches = pivot_officials(matches)
    if "matchVar" in required:
        matches = flag_var(matches)
    return matches.select(*columns)
