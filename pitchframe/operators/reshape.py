"""Flatten arrays of nested records into tables with a fixed schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode
from pyspark.sql.types import ArrayType, DataType, StructType

from pitchframe.functions.documents import TEXT, struct_of, read_json


@dataclass(frozen=True)
class Field:
    """Specification for extracting and parsing a column from a nested record.

    The value comes from the dotted `path`, or from `fallback` if that is null. `member` optionally
    selects a field within it. The result is parsed as the type `shape` and passed through `read`.
    """

    path: str
    read: Callable[[Column], Column] | None = None
    shape: DataType = TEXT
    fallback: str | None = None
    member: str | None = None

    @property
    def places(self) -> list[str]:
        """The candidate paths, in priority order."""
        return [self.path, self.fallback] if self.fallback else [self.path]

    def of(self, record: str) -> Column:
        """Extract this field from `record`, which is a column name or a SQL expression."""
        candidates = ", ".join(
            f"{record}.{quote_path(path.split('.'))}" for path in self.places
        )
        value_sql = f"coalesce({candidates})" if self.fallback else candidates
        parsed = expr(f"{value_sql}.`{self.member}`" if self.member else value_sql)
        return self.read(parsed) if self.read else parsed


def build_record_schema(fields: Iterable[Field]) -> StructType:
    """Build the minimal schema covering `fields`, so the parser skips everything else."""
    tree: dict = {}
    for field in fields:
        for path in field.places:
            *parents, leaf = path.split(".") + ([field.member] if field.member else [])
            reduce(lambda node, name: node.setdefault(name, {}), parents, tree)[
                leaf
            ] = field.shape
    return _as_struct(tree)


def unnest_records(
    payloads: DataFrame,
    path: str,
    schema: DataType,
    json_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode the JSON array at `path` in `body` into `record` and a 1-based `position`.

    A malformed body, or one without that array, produces no rows. Each body is parsed once.
    """
    records = read_json("body", path, ArrayType(schema), json_names)
    return unnest(payloads, records, "record").drop("body")


def unnest(
    df: DataFrame, array_col: Column | str, output_col: str, position: str = "position"
) -> DataFrame:
    """Explode `array_col` into `output_col`, with each element's 1-based index in `position`."""
    exploded = df.select("*", posexplode(array_col).alias("_index", output_col))
    return exploded.selectExpr("* EXCEPT (_index)", f"_index + 1 AS {position}")


def conform_columns(
    df: DataFrame, mapping: Mapping[str, Field], record_col: str = "record"
) -> DataFrame:
    """Replace the struct column `record_col` with the named, typed columns of `mapping`."""
    columns = {name: field.of(record_col) for name, field in mapping.items()}
    return df.withColumns(columns).drop(record_col)


def flatten_records(payloads: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Return one row per record, with structs flattened to dotted columns. Arrays stay intact."""
    records = unnest_records(payloads, path, schema)
    leaf_exprs = (
        f"{quote_path(['record', *segments])} AS {quote_path(['.'.join(segments)])}"
        for segments in _leaf_paths(schema)
    )
    return records.selectExpr("* EXCEPT (record)", *leaf_exprs)


def project_columns(
    df: DataFrame, schema: StructType | str, keep_rest: bool = False
) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing ones with null.

    With `keep_rest`, all other columns are appended.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    projected_cols = [
        (col(quote_path([field.name])) if field.name in df.columns else lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in target_schema
    ]
    extra_cols = [
        quote_path([name]) for name in df.columns if name not in target_schema.names
    ]
    return df.select(*projected_cols, *(extra_cols if keep_rest else []))


def union_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )


def quote_path(segments: Iterable[str]) -> str:
    """Build a SQL column path, backtick-quoting each segment to escape special characters."""
    return ".".join(f"`{segment.replace('`', '``')}`" for segment in segments)


def _as_struct(node: dict | DataType) -> DataType:
    if isinstance(node, DataType):
        return node
    return struct_of(**{name: _as_struct(child) for name, child in node.items()})


def _leaf_paths(schema: StructType) -> Iterator[list[str]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                [field.name, *segments] for segments in _leaf_paths(field.dataType)
            )
        else:
            yield [field.name]
