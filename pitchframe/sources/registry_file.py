"""Read and write the league registry as a user-editable CSV file.

The header names the columns: the canonical id, the league's name in the fm, sw and fb feeds, its
sw country name and fm country code, and the first season for which sw has events. A blank field
is null. The bundled `default_leagues.csv` lists 36 real competitions.
"""

from __future__ import annotations

import csv
import io
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from pitchframe.sources import files

COLUMNS = (
    "league",
    "fm_name",
    "sw_name",
    "fb_name",
    "country_name",
    "country_code",
    "events_from",
)


def read_registry(spark: SparkSession, path: str | None = None) -> list[tuple]:
    """Read and validate a registry file, or the default one, as tuples in `COLUMNS` order."""
    if path is None:
        text = (resources.files(__package__) / "default_leagues.csv").read_text("utf-8")
    elif (text := files.read_text(spark, str(path))) is None:
        raise FileNotFoundError(f"There is no registry file at {path}.")
    buffer = io.StringIO(text.removeprefix("\ufeff"), newline="")
    reader = csv.DictReader(buffer, quoting=csv.QUOTE_NOTNULL)
    if "league" not in (reader.fieldnames or ()) or set(reader.fieldnames) - set(
        COLUMNS
    ):
        raise ValueError(
            f"The header of {path} must name league, and only columns of {COLUMNS}."
        )
    rows = [tuple(row.get(name) for name in COLUMNS) for row in reader]
    league_ids = [row[0] for row in rows]
    if None in league_ids or len(set(league_ids)) < len(league_ids):
        raise ValueError(f"Each row of {path} needs a league id of its own.")
    return rows


def write_registry(registry: DataFrame, path: str) -> None:
    """Export `league_registry` to CSV. It is manually maintained and small enough to collect."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
    writer.writerows([COLUMNS, *registry.orderBy("league").collect()])
    files.write_text(registry.sparkSession, str(path), buffer.getvalue())
