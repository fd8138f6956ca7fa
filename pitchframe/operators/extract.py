"""Extract JSON payloads from raw responses.

A response's `varName` identifies the data to extract, which may be in a page's JSON script tag, in
its season selector, or in a JSONP call. If `varName` is null, the body itself is the payload.

Responses are deduplicated by id before parsing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get_json_object,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from pitchframe.functions.documents import (
    ANY,
    TEXT,
    json_list_length,
    map_of,
    read_json_sql,
)
from pitchframe.functions.markup import (
    extract_jsonp_payload,
    extract_option_values,
    extract_script_contents,
)
from pitchframe.functions.values import explode_non_null, let, let_sql
from pitchframe.operators.landings import FILE_IDENTITY, keep_latest
from pitchframe.operators.reshape import unnest
from pitchframe.operators.scans import filter_at_scan

SEASON_SELECTOR_ID = "seasonlist"

# Maps each supported varName to the path of its array within the JSONP argument.
JSONP_LISTS = {"allMatches": "match", "allEvents": "liveData.event"}

REJECTED = "rejected"
RESPONSE_KEYS = ("responseId", *FILE_IDENTITY, "fetchedAt")


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate on responseId. For a Parquet table, only the ids are shuffled."""
    return filter_at_scan(
        responses, lambda df: keep_latest(df, ["responseId"], ["responseId"])
    )


def extract_embedded_json(responses: DataFrame) -> DataFrame:
    """Merge each page's JSON scripts that have `varName` as a top-level key.

    The merge is shallow: a repeated key overwrites the earlier value. Malformed scripts are
    skipped, and pages with no usable script are dropped.
    """
    pages = _with_scripts(_responses_with_var_name(responses)).withColumn(
        "merged", explode_non_null(col("merged"))
    )
    return pages.select(
        "responseId",
        array_size("scripts").alias("scripts"),
        array_join(sort_array("merged.key"), ",").alias("topKeys"),
        _merged_item_count().alias("items"),
        _merged_json().alias("payload"),
    )


def extract_season_links(responses: DataFrame) -> DataFrame:
    """Return one row per option in each page's season selector, in page order."""
    pages = _responses_with_var_name(responses).select(
        "responseId", explode_non_null(_parse_season_links()).alias("links")
    )
    links = unnest(pages, "links", "link")
    return links.select("responseId", "position", "link")


def unwrap_jsonp(responses: DataFrame) -> DataFrame:
    """Extract the match or event list from each valid JSONP response as `{varName: list}`."""
    jsonp_responses = dedupe_responses(
        responses.where(col("varName").isin(*JSONP_LISTS))
    )
    valid = jsonp_responses.withColumn(
        "argument", extract_jsonp_payload("body", "callback")
    ).withColumn("items", explode_non_null(_jsonp_item_count()))
    return valid.select(
        "responseId", "varName", "items", _jsonp_payload().alias("payload")
    )


def extract_payloads(responses: DataFrame) -> DataFrame:
    """Return one row per distinct response with its payload and extraction `method`, or an `error`.

    Methods are tried in order: embedded, links, jsonp. `items` is the length of the requested
    list. Rejected responses keep their `body` for inspection.
    """
    has_var_name = isnotnull("varName")
    should_try_jsonp = expr(
        f"merged IS NULL AND links IS NULL AND varName IN {tuple(JSONP_LISTS)}"
    )
    method_sql = f"""CASE
        WHEN varName IS NULL AND body != '' THEN 'passthrough'
        WHEN merged IS NOT NULL THEN 'embedded'
        WHEN links IS NOT NULL THEN 'links'
        WHEN listed IS NOT NULL THEN 'jsonp'
        ELSE '{REJECTED}' END"""
    parsed = (
        _with_scripts(dedupe_responses(responses))
        .withColumn(
            "links", when(has_var_name & isnull("merged"), _parse_season_links())
        )
        .withColumn(
            "argument",
            when(should_try_jsonp, extract_jsonp_payload("body", "callback")),
        )
        .withColumn("listed", _jsonp_item_count())
        .withColumn("method", expr(method_sql))
    )
    payload = (
        when(expr("method = 'passthrough'"), col("body"))
        .when(isnotnull("merged"), _merged_json())
        .when(isnotnull("links"), _wrap_in_var_name(to_json("links")))
        .when(isnotnull("listed"), _jsonp_payload())
    )
    output_struct = struct(
        *RESPONSE_KEYS,
        "method",
        coalesce(_merged_item_count(), array_size("links"), "listed").alias("items"),
        expr(
            f"if(method = '{REJECTED}', if(body != '', 'no_payload', 'empty'), NULL) AS error"
        ),
        payload.alias("payload"),
        expr(f"if(method = '{REJECTED}', body, NULL) AS body"),
    )
    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the body.
    return parsed.select(inline_outer(array(output_struct)))


def with_outcome(extracted: DataFrame) -> DataFrame:
    """Add `outcome` (accepted or rejected). Partitioning by it lets one write fill both tables."""
    return extracted.withColumn(
        "outcome", expr(f"if(error IS NULL, 'accepted', '{REJECTED}')")
    )


def get_latest_downloads(
    extracted: DataFrame, key_cols: Sequence[str] = FILE_IDENTITY
) -> DataFrame:
    """Return the latest accepted payload for each file as `body`."""
    accepted = extracted.where("error IS NULL").selectExpr(
        *RESPONSE_KEYS, "payload AS body"
    )
    return keep_latest(accepted, key_cols, ["fetchedAt", "responseId"])


def _responses_with_var_name(responses: DataFrame) -> DataFrame:
    return dedupe_responses(responses.where("varName IS NOT NULL"))


def _with_scripts(pages: DataFrame) -> DataFrame:
    """Add the `scripts` that have `varName` as a key, and their `merged` entries (null if none).

    Each entry pairs a key with the JSON text of its last value.
    """
    variant_map, text_map = (
        read_json_sql("script", "", map_of(s)) for s in (ANY, TEXT)
    )
    matching_scripts_sql = (
        f"filter(scripts, script -> map_contains_key({variant_map}, varName))"
    )
    # Parsing as text preserves number formatting but strips the quotes from strings.
    entries_sql = f"""zip_with(map_entries({text_map}), map_values({variant_map}), (entry, parsed) ->
        named_struct('key', entry.key, 'text', if(schema_of_variant(parsed) = 'STRING',
            to_json(parsed), coalesce(entry.value, 'null'))))"""
    merged_sql = let_sql(
        "_all",
        f"flatten(transform(scripts, script -> {entries_sql}))",
        "transform(array_distinct(_all.key), k -> element_at(filter(_all, m -> m.key = k), -1))",
    )
    candidates = when(
        isnotnull("varName"), extract_script_contents("body", "application/json")
    )
    return (
        pages.withColumn("scripts", candidates)
        .withColumn("scripts", expr(matching_scripts_sql))
        .withColumn("merged", expr(f"if(size(scripts) > 0, {merged_sql}, NULL)"))
    )


def _parse_season_links() -> Column:
    option_values = extract_option_values("body", SEASON_SELECTOR_ID)
    return let(option_values, lambda links: when(array_size(links) > 0, links))


def _merged_item_count() -> Column:
    return expr("json_array_length(get(filter(merged, m -> m.key = varName), 0).text)")


def _merged_json() -> Column:
    entries_sql = (
        "transform(merged, m -> to_json(cast(m.key AS VARIANT)) || ':' || m.text)"
    )
    return expr(f"'{{' || array_join({entries_sql}, ',') || '}}'")


def _jsonp_item_count() -> Column:
    return _read_jsonp_list(lambda path: json_list_length("argument", path))


def _jsonp_payload() -> Column:
    return _wrap_in_var_name(
        _read_jsonp_list(lambda path: get_json_object("argument", f"$.{path}"))
    )


def _read_jsonp_list(read: Callable[[str], Column]) -> Column:
    var_name = col("varName")
    return coalesce(
        *(when(var_name == name, read(path)) for name, path in JSONP_LISTS.items())
    )


def _wrap_in_var_name(json_text: Column) -> Column:
    return concat(
        expr("'{' || to_json(cast(varName AS VARIANT)) || ':'"), json_text, lit("}")
    )
