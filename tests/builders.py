"""Builders for small test input tables. All leagues, teams and people are fictional."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchframe.sources.landing import TABLE_SCHEMAS
from tests.compare import rows

CROWN = "AVL-Crown League"
CROWN_2 = "AVL-Crown League 2"
CUP = "AVL-Lantern Cup"
LEAGUES = (CROWN, CROWN_2, CUP)
SEASONS = ("2023-2024", "2024", "2024-2025")

_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def frame(spark: SparkSession, schema: str, *values: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(spark: SparkSession, expression: Column, texts) -> list:
    """Evaluate an expression over a `text` column containing `texts`."""
    df = frame(spark, "text STRING", *((text,) for text in texts))
    return [value for (value,) in rows(df.select(expression.alias("value")))]


def write_rows(path: Path, table: str, values) -> None:
    """Write input table rows to a Parquet file, serializing dicts and lists as JSON."""
    fields = [field.split() for field in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema((name, _TYPES[sql_type]) for name, sql_type in fields)
    serialized = (
        [json.dumps(v) if isinstance(v, dict | list) else v for v in row]
        for row in values
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in serialized]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    columns = [field.split()[0] for field in TABLE_SCHEMAS[table].split(",")]
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=columns).to_pylist()


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables. Omitted tables default to their `listings` rows, or are empty."""
    rows_by_table = {**listings(), **tables}
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows_by_table.get(table, ()))
    return str(data_dir)


def listings() -> dict[str, list[tuple]]:
    """Build the registry, catalog and league file rows for `LEAGUES`."""
    names = [league.removeprefix("AVL-") for league in LEAGUES]
    fm = [
        {"id": n, "name": name, "pageUrl": f"/leagues/{n}"}
        for n, name in enumerate(names)
    ]
    sw = [
        {"id": f"c{n}", "name": name, "url": f"/c{n}"} for n, name in enumerate(names)
    ]
    country = {"id": "avl", "name": "Avelmark", "comps": sw}
    seasons_by_feed = {
        "fm": [season.replace("-", "/") for season in SEASONS],
        "sw": [
            f"/en_XA/soccer/x-{season}/s{n}/fixtures"
            for n, season in enumerate(SEASONS)
        ],
    }
    files = [(feed, league) for feed in seasons_by_feed for league in LEAGUES]
    return {
        "league_registry": [
            (league, league, name, None, "Avelmark", "AVL", "2023-2024")
            for league, name in zip(LEAGUES, names)
        ],
        "catalog_files": [
            (
                1,
                "fm",
                "allLeagues.json",
                {"countries": [{"ccode": "AVL", "leagues": fm}]},
                day(0),
            ),
            (
                2,
                "sw",
                "leagues.json",
                {"continents": [{"countries": [country]}]},
                day(0),
            ),
        ],
        "league_files": [
            (
                n,
                feed,
                f"leagues/{league}.json",
                {"allAvailableSeasons": seasons_by_feed[feed]},
                day(0),
            )
            for n, (feed, league) in enumerate(files)
        ],
    }


def fm_record(
    match_id, home="Harbour", away="Hill", status="FT", time="2024-03-01T17:00:00Z"
) -> dict:
    return {
        "id": match_id,
        "roundName": 1,
        "pageUrl": f"/matches/{match_id}",
        "home": {"id": f"f-{home}", "name": home},
        "away": {"id": f"f-{away}", "name": away},
        "status": {"utcTime": time, "scoreStr": "2 - 1", "reason": {"short": status}},
    }


def sw_record(
    match_id,
    home="Harbour",
    away="Hill",
    goals=(2, 1),
    date="2024-03-01",
    status="Played",
) -> dict:
    score = dict(zip(("home", "away"), goals))
    return {
        "matchInfo": {
            "id": match_id,
            "date": f"{date}Z",
            "time": "17:00:00Z",
            "description": f"{home} vs {away}",
            "contestant": [
                {"id": home.lower(), "name": home},
                {"id": away.lower(), "name": away},
            ],
        },
        "liveData": {
            "matchDetails": {
                "matchStatus": status,
                "scores": {"ft": score, "total": score},
            }
        },
    }


def fm_page(
    landing_id: int, records, league=CROWN, season="2024", page=1, at=None
) -> tuple:
    """Build an fm season page landing row. The fetch time `at` defaults to `day(landing_id)`."""
    body = (
        {"matches": {"allMatches": records}} if isinstance(records, list) else records
    )
    return (
        landing_id,
        f"seasons/{league}_{season}.html",
        page,
        body,
        at or day(landing_id),
    )


def sw_page(
    landing_id: int, records, league=CROWN, season="2024", page=1, at=None
) -> tuple:
    """Build an sw season page landing row. If `records` is a string, use it as the raw body."""
    body = {"allMatches": records} if isinstance(records, list) else records
    return (
        landing_id,
        f"seasons/{league}_{season}.html",
        page,
        body,
        at or day(landing_id),
    )


def event(
    event_id, type_id=1, second=0, team="harbour", player="p1", **overrides
) -> dict:
    return {
        "id": event_id,
        "typeId": type_id,
        "periodId": 1,
        "timeMin": second // 60,
        "timeSec": second % 60,
        "contestantId": team,
        "player": {"id": player},
        "outcome": 1,
        "x": 50.0,
        "y": 50.0,
        **overrides,
    }


def event_file_key(
    match_id, league=CROWN, date="2024-03-01", match="Harbour vs Hill"
) -> str:
    return f"events/{league}_{date} {match}_{match_id}.html"


def event_file(match_id, events, at=None, **key_parts) -> tuple:
    body = {"allEvents": events} if isinstance(events, list) else events
    return event_file_key(match_id, **key_parts), body, at or day(0)


def event_response(response_id: int, key: str, events: list, at=None) -> tuple:
    body = f"cb({json.dumps({'liveData': {'event': events}})});"
    return response_id, "sw", key, None, "allEvents", "cb", body, at or day(response_id)
