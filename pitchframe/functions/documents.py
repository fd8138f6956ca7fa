"""JSON parsing with strict syntax validation and permissive type handling.

A document that is not exactly one well-formed JSON value parses to null; truncated input never
yields a partial result. In a well-formed document, a type mismatch nulls only the affected value.

Neither of Spark's parsers does both. `from_json` is fast but nulls an entire array if one element
has the wrong type; casting a variant tolerates that, at more than twice the cost. Every document
therefore goes through `from_json` first. Only records it flags as corrupt are parsed again: first
with numeric fields as strings, then as variants if that also fails.

Every `json_expr` argument is a column name or a SQL expression.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_size, expr, try_variant_get
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pitchframe.functions.values import let_sql

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
ANY = VariantType()

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit')"""

# Spark's parsers stop after the first value, so the input is wrapped in an array and accepted
# only if the second element is this sentinel. It is random so that no input can imitate it.
_END_SENTINEL = f"end{secrets.token_hex(8)}"

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def struct_of(**fields: DataType) -> StructType:
    """Build the schema of a JSON object."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of(**fields: DataType) -> ArrayType:
    """Build the schema of a JSON array of objects."""
    return ArrayType(struct_of(**fields))


def map_of(value_type: DataType) -> MapType:
    """Build the schema of a JSON object with arbitrary keys. Key order is preserved."""
    return MapType(TEXT, value_type)


def read_json(
    json_expr: str,
    path: str,
    schema: DataType,
    json_names: Mapping[str, str] | None = None,
) -> Column:
    """Parse the value at a dotted `path` (empty for the whole document) using `schema`.

    Numbers and strings are coerced to each other as needed. `json_names` maps schema field names
    to JSON keys where they must differ, as Spark cannot distinguish `var` from `VAR` in one struct.
    """
    return expr(read_json_sql(json_expr, path, schema, json_names))


def read_json_sql(
    json_expr: str,
    path: str,
    schema: DataType,
    json_names: Mapping[str, str] | None = None,
) -> str:
    """Return the SQL for `read_json`, for embedding in a larger expression."""
    segments = path.split(".") if path else []
    name_map = json_names or {}
    string_schema = _numeric_types_to_string(schema)
    if string_schema != schema:
        fallback_sql = let_sql(
            "_text",
            read_json_sql(json_expr, path, string_schema, name_map),
            cast_to_schema_sql("_text", schema),
        )
    else:
        path_literal = _sql_literal(".".join(["$", *segments]))
        ddl_literal = _sql_literal(_to_ddl(schema, name_map))
        extract_sql = f"try_variant_get({_parse_variant_sql(json_expr)}, {path_literal}, {ddl_literal})"
        fallback_sql = f"cast({extract_sql} AS {_to_ddl(schema, {})})"

    root_schema = reduce(
        lambda inner, segment: struct_of(**{segment: inner}), reversed(segments), schema
    )
    root_sql = f"_read.{_END_SENTINEL}[0]"
    sentinel_sql = f"get(_read.{_END_SENTINEL}, 1)"
    if segments:
        root_schema = root_schema.add(_END_SENTINEL, TEXT)
        is_complete = f"{sentinel_sql}.{_END_SENTINEL} IS NOT NULL"
    elif schema in (map_of(TEXT), map_of(ANY)):
        is_complete = f"map_contains_key({sentinel_sql}, '{_END_SENTINEL}')"
    else:
        return fallback_sql
    envelope_sql = f"""concat('{{"{_END_SENTINEL}":[', {json_expr}, ',{{"{_END_SENTINEL}":""}}]}}')"""
    envelope_ddl = (
        f"{_END_SENTINEL} ARRAY<{_to_ddl(root_schema, name_map)}>, misfit STRING"
    )
    return let_sql(
        "_read",
        f"from_json({envelope_sql}, {_sql_literal(envelope_ddl)}, {_STRICT_JSON_OPTIONS})",
        f"""CASE WHEN _read.misfit IS NOT NULL THEN {fallback_sql}
            WHEN {is_complete} THEN cast({".".join([root_sql, *segments])} AS {_to_ddl(schema, {})}) END""",
    )


def cast_to_schema_sql(value: str, schema: DataType) -> str:
    """Build SQL that casts `value`, whose numeric fields are still strings, to `schema`.

    Only decimal notation is accepted, so `50f` and `NaN` become null. `1.0` is a valid integer.
    """
    if _numeric_types_to_string(schema) == schema:
        return value
    if isinstance(schema, StructType):
        fields = (
            f"'{f.name}', {cast_to_schema_sql(f'{value}.`{f.name}`', f.dataType)}"
            for f in schema
        )
        return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(schema, ArrayType):
        return f"transform({value}, _item -> {cast_to_schema_sql('_item', schema.elementType)})"
    double_sql = (
        f"if({value} RLIKE r'{_NUMBER_PATTERN}', try_cast({value} AS DOUBLE), NULL)"
    )
    if not isinstance(schema, IntegralType):
        return double_sql
    integral_sql = f"if({double_sql} % 1 = 0, {double_sql}, NULL)"
    type_name = schema.simpleString()
    return f"coalesce(try_cast({value} AS {type_name}), try_cast({integral_sql} AS {type_name}))"


def parse_json_document(json_expr: str) -> Column:
    """Parse the input as a variant; return null unless it is exactly one well-formed JSON value."""
    return expr(_parse_variant_sql(json_expr))


def json_elements(json_expr: str, path: str) -> Column:
    """Return the elements of the array at a dotted `path` as variants."""
    return try_variant_get(
        parse_json_document(json_expr), f"$.{path}", "array<variant>"
    )


def is_valid_json(json_expr: str) -> Column:
    """Check whether the input is exactly one well-formed JSON value."""
    return parse_json_document(json_expr).isNotNull()


def json_list_length(json_expr: str, path: str) -> Column:
    """Return the array length at `path` (null if no array) without deserializing the elements."""
    return array_size(read_json(json_expr, path, array_of()))


def _parse_variant_sql(json_expr: str) -> str:
    """Build SQL that parses the whole document as a variant."""
    is_complete = f"try_variant_get(_pair, '$[1]', 'string') = '{_END_SENTINEL}'"
    document_sql = f"if({is_complete}, try_variant_get(_pair, '$[0]'), NULL)"
    return let_sql(
        "_pair",
        f"""try_parse_json(concat('[', {json_expr}, ',"{_END_SENTINEL}"]'))""",
        document_sql,
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _numeric_types_to_string(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return struct_of(
            **{field.name: _numeric_types_to_string(field.dataType) for field in schema}
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_numeric_types_to_string(schema.elementType))
    return TEXT if isinstance(schema, NumericType) else schema


def _to_ddl(schema: DataType, name_map: Mapping[str, str]) -> str:
    if isinstance(schema, StructType):
        escaped_names = (
            name_map.get(name, name).replace("`", "``") for name in schema.names
        )
        fields = (
            f"`{name}`:{_to_ddl(field.dataType, name_map)}"
            for name, field in zip(escaped_names, schema)
        )
        return f"STRUCT<{','.join(fields)}>"
    if isinstance(schema, ArrayType):
        return f"ARRAY<{_to_ddl(schema.elementType, name_map)}>"
    return schema.simpleString()
