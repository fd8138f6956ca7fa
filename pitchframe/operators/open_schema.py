"""Schema inference for raw events: discover the fields present and flatten them into columns.

Spark infers each event's schema, and only the few distinct schemas are parsed into field paths.
Feed field names are never embedded in SQL text, where Spark would apply variable substitution.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType

from pitchframe.functions.documents import (
    DOUBLE,
    TEXT,
    json_elements,
    struct_of,
    cast_to_schema_sql,
)
from pitchframe.operators.events import EVENT_FIELDS, EVENT_LIST, MATCH_KEYS
from pitchframe.operators.reshape import unnest
from pitchframe.runtime import materialize_lookup, materialize

# The path segments of a nested field; `_ARRAY_ELEMENT` marks descent into an array.
FieldPath = tuple[str | None, ...]
_ARRAY_ELEMENT = None

_LEADING_COLUMNS = (*MATCH_KEYS, "fileKey", "position")

_DECLARED_TYPES = {
    tuple(field.path.split(".")): field.shape
    for field in EVENT_FIELDS.values()
    if not isinstance(field.shape, ArrayType)
}

# Matches an unpaired surrogate escape preceded by an even number of backslashes.
_LONE_SURROGATE = (
    r"(?i)(?<!\\)((?:\\\\)*+)"
    r"(?:\\ud[89ab]\p{XDigit}{2}(?!\\ud[c-f])|(?<!\\ud[89ab]..)\\ud[c-f]\p{XDigit}{2})"
)


def json_type(kind: str) -> str:
    """Return SQL that maps a value kind to its JSON type, collapsing numeric kinds to `number`."""
    return f"if({kind} IN ('integer', 'fraction', 'huge'), 'number', {kind})"


def profile_schema(files: DataFrame) -> DataFrame:
    """Return the event count, file count and date range for each dotted path and JSON type.

    Recurses into objects at any depth, but not into arrays. An explicit null counts as a type.
    """
    schema_counts = materialize(
        _infer_event_schemas(files).groupBy("fileKey", "matchDate", "shape").count()
    )
    field_sql = f"named_struct('path', leaf.path, 'jsonType', {json_type('leaf.kind')})"
    fields_sql = f"""array_distinct(
        transform(filter(leaves, leaf -> leaf.path IS NOT NULL), leaf -> {field_sql})) AS fields"""
    schema_fields = materialize_lookup(
        _with_leaf_fields(schema_counts).selectExpr("shape", fields_sql)
    )
    return (
        schema_counts.join(schema_fields, "shape")
        .select("fileKey", "matchDate", "count", inline("fields"))
        .groupBy("path", "jsonType")
        .agg(
            expr("sum(count) AS events"),
            expr("count(DISTINCT fileKey) AS files"),
            expr("min(matchDate) AS firstDate"),
            expr("max(matchDate) AS lastDate"),
        )
    )


def profile_field_kinds(files: DataFrame) -> DataFrame:
    """Return one row per league, event field and observed value `kind`.

    `steps` holds the field's path segments, `path` is their dotted form (null inside an array), and
    `fetchedAt` is the fetch time of the earliest file in which it appeared.
    """
    first_seen = F.min("fetchedAt").alias("fetchedAt")
    league_schemas = materialize(
        _infer_event_schemas(files).groupBy("league", "shape").agg(first_seen)
    )
    leaves = league_schemas.join(_with_leaf_fields(league_schemas), "shape").select(
        "*", inline("leaves")
    )
    return leaves.groupBy("league", "steps", "path", "kind").agg(first_seen)


def infer_fields(files: DataFrame) -> dict[FieldPath, DataType]:
    """Infer the type of every event field in `files`, using `resolve_field_types`."""
    return resolve_field_types(
        _with_leaf_fields(_infer_event_schemas(files)).select(inline("leaves"))
    )


def resolve_field_types(field_profile: DataFrame) -> dict[FieldPath, DataType]:
    """Resolve one Spark type per field from any number of `profile_field_kinds` rows.

    Declared fields come first and keep their types. Other fields become BIGINT, DOUBLE, BOOLEAN or
    a typed array if all their values fit, and otherwise fall back to string to avoid data loss.
    """
    rows = field_profile.groupBy("steps").agg(collect_set("kind")).collect()
    kinds = {
        tuple(json.loads(path)): set(observed) - {"null"} for path, observed in rows
    }
    children = defaultdict(set)
    for path in kinds:
        for depth, segment in enumerate(path):
            children[path[:depth]] |= {segment} - {_ARRAY_ELEMENT}

    def resolve_value_type(path: FieldPath) -> DataType:
        if kinds.get(path) == {"array"}:
            return ArrayType(resolve_nested_type((*path, _ARRAY_ELEMENT)))
        return _common_type(kinds.get(path, set()))

    def resolve_nested_type(path: FieldPath) -> DataType:
        """Resolve a type inside an array, where objects are not flattened."""
        names = sorted(children[path])
        if not names:
            return resolve_value_type(path)
        if kinds.get(path) or len(set(map(str.lower, names))) < len(names):
            return TEXT
        return struct_of(**{name: resolve_nested_type((*path, name)) for name in names})

    declared = {
        path: data_type for path, data_type in _DECLARED_TYPES.items() if path in kinds
    }
    undeclared = sorted(
        path for path in kinds if _ARRAY_ELEMENT not in path and path not in declared
    )
    return declared | {path: resolve_value_type(path) for path in undeclared}


def flatten_events(
    files: DataFrame, fields: dict[FieldPath, DataType] | None = None
) -> DataFrame:
    """Return one row per event: match keys, fileKey, position, then a dotted column per field.

    If `fields` is omitted, it is inferred in an extra pass over all files. Column names that would
    collide in Spark get a numeric suffix, as in `X_2`.
    """
    fields = infer_fields(files) if fields is None else fields
    # Use generated aliases, since feed names may differ only in case or contain any character.
    names = dict.fromkeys(segment for path in fields for segment in path)
    aliases = {name: f"field{index}" for index, name in enumerate(names)}

    # A field that is a leaf in one event and an object in another needs separate structs.
    layers: dict[str, dict] = defaultdict(dict)
    field_exprs = []
    for path, data_type in fields.items():
        layer = f"layer{sum(path[:length] in fields for length in range(1, len(path)))}"
        node = layers[layer]
        for segment in path[:-1]:
            node = node.setdefault(segment, {})
        field_ref = ".".join([layer, *(aliases[segment] for segment in path)])
        needs_cast = _DECLARED_TYPES.get(path) == data_type
        node[path[-1]] = TEXT if needs_cast else data_type
        field_exprs.append(
            cast_to_schema_sql(field_ref, data_type) if needs_cast else field_ref
        )

    structs = [
        col("event")
        .try_cast(_build_struct_type(tree, {}))
        .cast(_build_struct_type(tree, aliases))
        .alias(layer)
        for layer, tree in layers.items()
    ]
    # The generator makes Spark evaluate each struct once instead of once per extracted field.
    parsed = _parse_variant_events(files).select(
        inline(array(struct(*_LEADING_COLUMNS, *structs)))
    )
    column_names = _make_unique_names(
        [".".join(path) for path in fields], taken=_LEADING_COLUMNS
    )
    return parsed.selectExpr(*_LEADING_COLUMNS, *field_exprs).toDF(
        *_LEADING_COLUMNS, *column_names
    )


def _parse_variant_events(files: DataFrame) -> DataFrame:
    """Parse each `event` as a variant. Unpaired surrogates cannot be stored and become U+FFFD."""
    body = col("body")
    sanitized_body = when(
        body.contains("\\u"), regexp_replace(body, _LONE_SURROGATE, "$1\ufffd")
    )
    sanitized_files = files.withColumn("body", sanitized_body.otherwise(body))
    return unnest(sanitized_files, json_elements("body", EVENT_LIST), "event")


def _infer_event_schemas(files: DataFrame) -> DataFrame:
    return _parse_variant_events(files).selectExpr(
        "* EXCEPT (event)", "schema_of_variant(event) AS shape"
    )


def _with_leaf_fields(schemas: DataFrame) -> DataFrame:
    """Parse each distinct object schema into leaves with steps, path (null in arrays) and kind."""
    token_pattern = re.compile(
        r"(?P<name>`(?:[^`]|``)*`|\w+): |(?P<type>\w+(?:\(\d+,\d+\))?)<?|>"
    )
    is_large_integer = re.compile(r"DECIMAL\((19|[23]\d),0\)").fullmatch
    kind_by_type = {
        "ARRAY": "array",
        "BIGINT": "integer",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "VARIANT": "mixed",
        "VOID": "null",
    }

    def parse_leaves(ddl: str) -> Iterator[tuple]:
        stack, segments = [], ()
        for token in token_pattern.finditer(ddl):
            name, type_name = token["name"], token["type"]
            if name:
                segments = (
                    *stack[-1],
                    name[1:-1].replace("``", "`") if "`" in name else name,
                )
            elif not type_name:
                stack.pop()
            elif type_name == "OBJECT":
                stack.append(segments)
            else:
                path = None if None in segments else ".".join(segments)
                numeric_kind = "huge" if is_large_integer(type_name) else "fraction"
                yield json.dumps(segments), path, kind_by_type.get(
                    type_name, numeric_kind
                )
                if type_name == "ARRAY":
                    stack.append(segments)
                    segments = (*segments, None)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_type = pa.struct(dict.fromkeys(("steps", "path", "kind"), pa.string()))
        arrow_schema = pa.schema({"shape": pa.string(), "leaves": pa.list_(leaf_type)})
        for batch in batches:
            object_ddls = [
                ddl for ddl in batch["shape"].to_pylist() if ddl.startswith("OBJECT")
            ]
            leaves = [list(parse_leaves(ddl)) for ddl in object_ddls]
            yield pa.record_batch([object_ddls, leaves], schema=arrow_schema)

    output_schema = (
        "shape STRING, leaves ARRAY<STRUCT<steps: STRING, path: STRING, kind: STRING>>"
    )
    return schemas.select("shape").distinct().mapInArrow(parse_batches, output_schema)


def _build_struct_type(node: dict | DataType, aliases: Mapping[str, str]) -> DataType:
    if isinstance(node, DataType):
        return node
    return struct_of(
        **{
            aliases.get(name, name): _build_struct_type(child, aliases)
            for name, child in node.items()
        }
    )


def _common_type(kinds: set[str]) -> DataType:
    if kinds == {"integer"}:
        return LongType()
    if kinds in ({"fraction"}, {"integer", "fraction"}):
        return DOUBLE
    return BooleanType() if kinds == {"boolean"} else TEXT


def _make_unique_names(names: Sequence[str], taken: Sequence[str]) -> Iterator[str]:
    used = {name.lower() for name in taken}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used or not candidate:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        yield candidate
