"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from pitchframe.runtime import CHECKPOINT_DIR

SYLLABLES = {
    "en": "th er an ing ou wh st".split(),
    "de": "sch ung ei keit ö zu ge".split(),
    "fr": "eau qu oi é ment aux ç".split(),
    "es": "ción ll ado ñ os ue á".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces ",
    "tab\tand\r\nbreaks\x0b\x0c\n\nEnd.\n",
    "it's we'll 'quoted' don't",
    "ÄÖÜ straße İ ǅ",
    "no\u00a0break \u00a0 \u2003wide\u0085 \x1c x",
    "日本語のテキスト。次の文。",
    "😀 emoji 👩\u200d👩\u200d👧 \U0010ffff",
    "\ufeffmark \x00 nul",
    "12345 3.14 a1b2 <s> </s> <0x41>",
]

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]

# Finite vectors whose scores exceed the precision or range of float32, float64 or int64.
LARGE_MAGNITUDE_VECTORS = [
    [magnitude, 1.0] for magnitude in (1e4, 1e7, 2.0**45, 2.0**100, -(2.0**127))
] + [[2.0**100, 2.0]]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "id node parent count key score rate copies draw content place chunk spans candidates ids"
    " fingerprint component_id statistics vector values rank query serial domain quality"
).split()


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate sentences of random synthetic words, determined by `seed`."""
    rng = random.Random(seed)
    sentences = []
    while words > 0:
        length = min(rng.randint(5, 12), words)
        word_syllables = (
            rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(length)
        )
        sentences.append(" ".join(map("".join, word_syllables)).capitalize() + ".")
        words -= length
    return " ".join(sentences)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    tokens = prose(seed, words).split()
    return [
        " | ".join(tokens),
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(tokens[:1] * words),
    ][seed % 4]


def reference_words(text: str | None) -> list[str]:
    """Tokenize text into words, lowercasing only ASCII letters."""
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def is_finite(vector) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def round_to_float32(matrix: np.ndarray) -> list[list[float]]:
    """Return the matrix rows rounded to float32, matching a round trip through a float column."""
    return matrix.astype(np.float32).tolist()


def as_long(score: int) -> int | None:
    return score if score in range(-(2**63), 2**63) else None


def table(
    spark: SparkSession, rows: Iterable[Sequence], **types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`."""
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def make_embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (vec_id, embedding, label) DataFrame with extra conflicting columns."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    return with_conflicting_columns(table(spark, rows, **types))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in (*_CONFLICTING_COLUMNS, "odd.name")}
    return rows.withColumns({**extra_columns, "parts": create_map(lit(1), lit(2))})


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate tables in the checkpoint directory."""
    return {path.name for path in Path(spark.conf.get(CHECKPOINT_DIR)).glob("stage-*")}


def min_component_ids(
    ids: Sequence, edges: Iterable[tuple[int, int]]
) -> list[Hashable]:
    """Return the minimum non-null ID in each node's connected component. Edges index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
