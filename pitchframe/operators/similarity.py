"""An exact similarity join on names that avoids an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array

from pitchframe.operators.joins import salted_join
from pitchframe.runtime import materialize, spread

# A trigram is three ASCII letters or digits, encoded as a base-36 number.
_TRIGRAM_CODES = 36**3

# Names with more trigrams than this would produce too many pairs, so they join on single tokens.
_MAX_TOKENS_FOR_PAIRS = 60

_TRIGRAMS_SQL = """array_distinct(regexp_extract_all(
    lower(regexp_replace(name, '[^A-Za-z0-9]', '')), '(?=(...))', 1))"""


def find_similar_names(names: DataFrame, block_col: str, threshold: float) -> DataFrame:
    """Find all left/right name pairs that share a blocking key and have similarity >= `threshold`.

    `names` has the columns `block_col`, name and isLeft, and should be materialized. The result has
    `block_col`, leftName, rightName and similarity: the Jaccard index of the names' trigrams, after
    removing everything but ASCII letters and digits and lowercasing.

    With trigrams sorted by ascending frequency, matching names share two tokens in a short prefix
    (the extended prefix filter of Wang, Li and Feng, 2012). Joining on these pairs of rare trigrams
    has no false negatives and avoids generating candidates from words common in club names.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    trigrams = spread(names).selectExpr("*", f"explode({_TRIGRAMS_SQL}) AS gram")
    # Safe to broadcast: at most one row per possible trigram, regardless of the number of names.
    frequencies = broadcast(trigrams.groupBy("gram").count())
    token = expr(f"count * {_TRIGRAM_CODES} + bigint(conv(gram, 36, 10))")
    tokenized = materialize(
        trigrams.join(frequencies, "gram")
        .groupBy(block_col, "name", "isLeft")
        .agg(sort_array(collect_list(token)).alias("tokens"))
    )
    relaxed_threshold = threshold - 1e-9
    left = _build_prefix_signatures(
        tokenized.where("isLeft"), block_col, relaxed_threshold, "left"
    )
    right = _build_prefix_signatures(
        tokenized.where("NOT isLeft"), block_col, relaxed_threshold, "right"
    )

    total_size = "(size(leftTokens) + size(rightTokens))"
    positional_filter = f"2 + least(leftRest, rightRest) >= {relaxed_threshold / (1 + relaxed_threshold)}D * {total_size}"
    overlap = (
        f"if({positional_filter}, size(array_intersect(leftTokens, rightTokens)), 0)"
    )
    return (
        salted_join(left, right, [block_col, "signature"])
        .where(
            f"{overlap} >= {relaxed_threshold / (1 + relaxed_threshold)}D * {total_size}"
        )
        .selectExpr(
            block_col,
            "leftName",
            "rightName",
            f"{overlap} / ({total_size} - {overlap}) AS similarity",
        )
        .distinct()
        .where(col("similarity") >= threshold)
    )


def _build_prefix_signatures(
    tokenized: DataFrame, block_col: str, threshold: float, side: str
) -> DataFrame:
    """Return one row per pair of prefix tokens, with the number of tokens after the second.

    A single-token signature pairs a token with itself. These are emitted for names so short that
    one shared token is enough, and for names long enough to match one that has no pair signatures.
    """
    use_single_tokens = (
        f"needed = 1 OR size(tokens) >= {threshold * _MAX_TOKENS_FOR_PAIRS}D"
    )
    first_tokens = f"""slice(tokens, 1, if(size(tokens) <= {_MAX_TOKENS_FOR_PAIRS}, second, 0))
        || slice(tokens, second + 1, if({use_single_tokens}, 1, 0))"""
    return (
        tokenized.selectExpr("*", f"int(ceil({threshold}D * size(tokens))) AS needed")
        .selectExpr(
            "*",
            "explode(sequence(0, size(tokens) - greatest(needed - 1, 1))) AS second",
        )
        .selectExpr("*", f"explode({first_tokens}) AS firstToken")
        .selectExpr(
            block_col,
            "xxhash64(firstToken, tokens[second]) AS signature",
            f"name AS {side}Name",
            f"tokens AS {side}Tokens",
            f"size(tokens) - second - 1 AS {side}Rest",
        )
    )
