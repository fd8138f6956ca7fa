"""Extract data from HTML pages and JSONP responses.

The pages are not valid XML, so `xpath` cannot parse them. Instead, a single regex tokenizes a page
into comments, script-like elements and tags, so content inside the first two is never mistaken for
a tag. Every alternative can match to the end of a truncated page, and none backtracks.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_size,
    call_function,
    coalesce,
    concat,
    conv,
    from_json,
    get,
    lit,
    lpad,
    nullifzero,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
)

from pitchframe.functions.values import ColumnOrName, to_column, matches_pattern, let

_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+(?>{_VALUE}))*+"
_NAME_END = r"(?![^\s/>])"
_TOKEN = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<(script|style|textarea|title){_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_NAME_END}[^>]*+>|\z)"
    rf"|</?[a-z]{_ATTRIBUTES}>?"
)
_CLOSED_SCRIPT = (
    rf"(?is)\A<script{_NAME_END}{_ATTRIBUTES}>(.*)</script{_NAME_END}[^>]*+>\z"
)
_DIV_OR_OPTION = rf"(?i)\A<(?:/?div|option){_NAME_END}{_ATTRIBUTES}>\z"
_ENTITY = r"&(?:#\d+|#[xX]\p{XDigit}+|\p{Alnum}+);"

# HTML named entities, sorted by name length so that lookups find the common ones early.
_NAMED_ENTITIES_JSON = json.dumps(
    {f"&{name}": html5[name] for name in sorted(html5, key=len) if name.endswith(";")}
)


def extract_script_contents(page: ColumnOrName, media_type: str) -> Column:
    """Extract the text of each closed script element with exactly this type, in document order."""
    scripts = F.filter(
        _tokenize_html(page, mentioning=media_type),
        lambda token: token.rlike(_CLOSED_SCRIPT)
        & (extract_attribute(token, "type") == media_type),
    )
    return transform(scripts, lambda script: regexp_extract(script, _CLOSED_SCRIPT, 1))


def extract_option_values(page: ColumnOrName, div_id: str) -> Column:
    """Extract the decoded value of every option, at any depth, in the first div with id `div_id`.

    An option without a value yields an empty string. The result is null if no div matches.
    """

    def is_target(tag: Column) -> Column:
        return tag.ilike("<div%") & (extract_attribute(tag, "id") == div_id)

    def slice_from_target(tags: Column) -> Column:
        start = array_position(transform(tags, is_target), True)
        return F.slice(tags, nullifzero(start).cast("int"), array_size(tags))

    def count_while_open(acc: Column, tag: Column) -> Column:
        depth, tag_count = get(acc, 0), get(acc, 1)
        delta = when(tag.ilike("<div%"), 1).when(tag.like("</%"), -1).otherwise(0)
        return when(
            (depth > 0) | (tag_count == 0), array(depth + delta, tag_count + 1)
        ).otherwise(acc)

    def slice_to_closing_tag(tags: Column) -> Column:
        return F.slice(tags, 1, get(aggregate(tags, lit([0, 0]), count_while_open), 1))

    tags = F.filter(
        _tokenize_html(page, mentioning=div_id),
        lambda token: token.rlike(_DIV_OR_OPTION),
    )
    target_tags = let(let(tags, slice_from_target), slice_to_closing_tag)
    return transform(
        F.filter(target_tags, lambda tag: tag.ilike("<option%")),
        lambda tag: decode_entities(coalesce(extract_attribute(tag, "value"), lit(""))),
    )


def extract_attribute(tag: ColumnOrName, name: str) -> Column:
    """Return the unquoted value of an opening tag's first `name` attribute, or null if absent."""
    any_attr = rf"[\s/]*+[^\s/>=]++(?:\s*+=\s*+(?>{_VALUE}))?+"
    target_attr = rf"[\s/]*+{name}(?![^\s/>=])"
    pattern = rf"(?i)\A<[^\s/>]++(?:(?!{target_attr}){any_attr})*+{target_attr}(?:\s*+=\s*+({_VALUE}))?"
    raw_value = get(regexp_extract_all(tag, lit(pattern)), 0)
    return regexp_replace(raw_value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def decode_entities(text: ColumnOrName) -> Column:
    """Decode HTML entities (`&amp;`, `&#39;`, `&#x27;`) once, leaving unknown names unchanged."""
    named_entities = from_json(lit(_NAMED_ENTITIES_JSON), "map<string,string>")

    def decode(token: Column) -> Column:
        decimal = regexp_substr(token, lit(r"(?<=#)\d{1,9}(?=;)"))
        hexadecimal = regexp_substr(token, lit(r"(?<=#[xX])\p{XDigit}{1,8}(?=;)"))
        code_point = upper(lpad(coalesce(hexadecimal, conv(decimal, 10, 16)), 8, "0"))
        # Map zero, surrogates and out-of-range code points to the replacement character (U+FFFD).
        sanitized = regexp_replace(
            code_point, r"\A(0{8}|0000D[89A-F]..|(?!000|0010).{8})\z", "0000FFFD"
        )
        character = coalesce(
            F.decode(unhex(sanitized), "UTF-32"), try_element_at(named_entities, token)
        )
        return coalesce(when(token.like("&%;"), character), token)

    tokens = regexp_extract_all(text, lit(rf"{_ENTITY}|&|[^&]+"), 0)
    return array_join(transform(tokens, decode), "")


def extract_jsonp_payload(response: ColumnOrName, callback: ColumnOrName) -> Column:
    """Return the text between the first `callback(` and the last `)`, or null if there is no call.

    A null `callback` matches any name. Only whitespace and `;` may follow the call.
    """
    call_prefix = concat(coalesce(callback, lit("")), lit("("))
    head = call_function("substring_index", response, call_prefix, lit(1))
    tail = substring_index(response, ")", -1)
    # Slice by byte offset to avoid scanning characters. The length is negative if there is no call.
    offset = octet_length(concat(head, call_prefix))
    length = octet_length(response) - offset - octet_length(tail) - 1
    payload = substr(to_column(response).cast("binary"), offset + 1, length).cast(
        "string"
    )
    return when((length >= 0) & matches_pattern(tail, r"[\s;]*"), payload)


def _tokenize_html(page: ColumnOrName, mentioning: str) -> Column:
    """Return a page's comments, script-like elements and tags, or null if it lacks `mentioning`."""
    page = to_column(page)
    return when(page.contains(mentioning), regexp_extract_all(page, lit(_TOKEN), 0))
