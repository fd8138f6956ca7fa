"""Parse event files into raw event rows or a cleaned event log per match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrays_zip, expr, isnotnull
from pyspark.sql.types import ArrayType

from pitchframe.functions.documents import (
    DOUBLE,
    INT,
    TEXT,
    array_of,
    read_json,
    read_json_sql,
    cast_to_schema_sql,
)
from pitchframe.functions.keys import parse_event_key
from pitchframe.functions.pitch import QUALIFIER_IDS, on_pitch
from pitchframe.functions.values import finite, let_sql
from pitchframe.operators.landings import keep_latest
from pitchframe.operators.reshape import (
    Field,
    conform_columns,
    build_record_schema,
    unnest,
    unnest_records,
)

EVENT_LIST = "allEvents"
MATCH_KEYS = ("league", "match", "matchId", "matchDate")

EVENT_FIELDS = {
    "id": Field("id"),
    "typeId": Field("typeId", shape=INT),
    "periodId": Field("periodId", shape=INT),
    "timeMin": Field("timeMin", shape=INT),
    "timeSec": Field("timeSec", shape=INT),
    "contestantId": Field("contestantId"),
    "playerId": Field("player.id"),
    "outcome": Field("outcome", shape=INT),
    "x": Field("x", finite, DOUBLE),
    "y": Field("y", finite, DOUBLE),
    "qualifierCount": Field("qualifier", array_size, array_of()),
}

CLEAN_COLUMNS = (
    *(
        "eventId",
        "league",
        "matchDate",
        "seq",
        "periodId",
        "clock",
        "typeId",
        "teamId",
        "playerId",
    ),
    *("outcome", "x", "y", *QUALIFIER_IDS),
)

_QUALIFIERS = Field("qualifier", shape=array_of(id=INT, value=TEXT))

_LOG_FIELDS = {
    "eventId": EVENT_FIELDS["id"],
    "teamId": EVENT_FIELDS["contestantId"],
    **{
        name: EVENT_FIELDS[name]
        for name in ("typeId", "periodId", "timeMin", "timeSec")
    },
    **{name: EVENT_FIELDS[name] for name in ("playerId", "outcome")},
    "x": Field("x", on_pitch, DOUBLE),
    "y": Field("y", on_pitch, DOUBLE),
    "qualifiers": _QUALIFIERS,
}

# Sorts a null period or clock after all non-null values.
_NULLS_LAST_SENTINEL = 2**63 - 1

# The parsed fields that each derived column of the cleaned log depends on.
_COLUMN_DEPENDENCIES = {
    "seq": ("periodId", "timeMin", "timeSec"),
    "clock": ("timeMin", "timeSec"),
    **dict.fromkeys(QUALIFIER_IDS, ("qualifiers",)),
}


def with_match_keys(event_files: DataFrame) -> DataFrame:
    """Add league, match, matchId and matchDate, parsed from each file's name."""
    return event_files.withColumns(parse_event_key("fileKey"))


def unnest_events(
    files: DataFrame,
    fields: Mapping[str, Field] = EVENT_FIELDS,
    keep_json: bool = False,
) -> DataFrame:
    """Return one row per event in each file: match keys, fileKey, position, then `fields`.

    Events are not deduplicated. With `keep_json`, the `event` column holds the full event as JSON
    to preserve undeclared fields. Extracting that text takes a second scan that materializes no
    values, which is much cheaper than deriving both the fields and the text from one variant.
    """
    keyed_files = files.select(*MATCH_KEYS, "fileKey", "body")
    schema = build_record_schema(fields.values())
    if not keep_json:
        return conform_columns(unnest_records(keyed_files, EVENT_LIST, schema), fields)
    parsed_and_raw = arrays_zip(
        read_json("body", EVENT_LIST, ArrayType(schema)).alias("record"),
        read_json("body", EVENT_LIST, ArrayType(TEXT)).alias("text"),
    )
    events = unnest(keyed_files, parsed_and_raw, "pair").withColumn(
        "record", expr("pair.record")
    )
    event_json = expr("if(pair.record IS NULL, NULL, pair.text)")
    return (
        conform_columns(events, fields)
        .withColumn("event", event_json)
        .drop("body", "pair")
    )


def unnest_qualifiers(files: DataFrame) -> DataFrame:
    """Return one row per event qualifier, keyed by file, event position and qualifier position."""
    events = unnest_events(
        files, {"eventId": EVENT_FIELDS["id"], "qualifiers": _QUALIFIERS}
    )
    return unnest(events, "qualifiers", "qualifier", "qualifierPosition").selectExpr(
        *("fileKey", "position", "qualifierPosition", "matchId", "eventId"),
        "qualifier.id AS qualifierId",
        "qualifier.value AS value",
    )


def clean_event_log(
    files: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Build an ordered log per match with matchId and `columns`, parsing only the required fields.

    Uses each match's latest file that has events, and keeps the last event for each id. `seq`
    numbers events by period, clock and position in the file. Coordinates off the pitch become null.

    The only shuffle moves one row per match, with its events in an array. The result stays
    partitioned by matchId, so per-match windows, aggregations and joins need no further shuffle,
    and no group is larger than a single file.
    """
    required_fields = {
        "eventId",
        *(
            name
            for column in columns
            for name in _COLUMN_DEPENDENCIES.get(column, [column])
        ),
    }
    fields = {
        name: field for name, field in _LOG_FIELDS.items() if name in required_fields
    }
    events_sql = read_json_sql(
        "body", EVENT_LIST, ArrayType(build_record_schema(fields.values()))
    )
    deduped_events = _dedupe_events(events_sql, in_order="seq" in columns)
    parsed_files = files.select(
        "league",
        "matchId",
        "matchDate",
        "fetchedAt",
        "fileKey",
        deduped_events.alias("events"),
    )
    latest_files = keep_latest(
        parsed_files, ["matchId"], [isnotnull("events"), "fetchedAt", "fileKey"]
    )

    event_log = conform_columns(
        unnest(latest_files, "events", "record", position="seq"), fields
    )
    derived_cols = {
        name: _extract_qualifier(name) for name in columns if name in QUALIFIER_IDS
    }
    if "clock" in columns:
        derived_cols["clock"] = expr("60L * timeMin + timeSec")
    return event_log.withColumns(derived_cols).select("matchId", *columns)


def _dedupe_events(events_sql: str, in_order: bool) -> Column:
    """Keep the last event per id, sorted chronologically if `in_order`. Null if the input is empty.

    Sorting small keys within the array is much cheaper than two windows over the exploded rows.
    """
    all_indices = "sequence(0, size(_all) - 1)"
    last_index_per_id = let_sql(
        "_sorted",
        "sort_array(transform(_all, (e, i) -> named_struct('id', e.id, 'place', i)))",
        "filter(_sorted, (e, i) -> e.id IS NOT NULL AND NOT e.id <=> get(_sorted, i + 1).id).place",
    )
    ids_are_unique = "size(array_except(_all.id, array(NULL))) = size(_all)"
    indices = f"if({ids_are_unique}, {all_indices}, {last_index_per_id})"
    if in_order:
        sort_key = f"""named_struct(
            'period', coalesce(_all[i].periodId, {_NULLS_LAST_SENTINEL}),
            'clock', coalesce(60L * _all[i].timeMin + _all[i].timeSec, {_NULLS_LAST_SENTINEL}),
            'place', i)"""
        indices = f"sort_array(transform({indices}, i -> {sort_key})).place"
    deduped_sql = f"if(size(_all) > 0, transform({indices}, i -> _all[i]), NULL)"
    return expr(let_sql("_all", events_sql, deduped_sql))


def _extract_qualifier(name: str) -> Column:
    position = f"int(array_position(qualifiers.id, {QUALIFIER_IDS[name]}))"
    value = f"get(qualifiers, {position} - 1).value"
    return (
        on_pitch(expr(cast_to_schema_sql(value, DOUBLE)))
        if name in ("endX", "endY")
        else expr(value)
    )
