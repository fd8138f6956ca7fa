"""Maintain one stored row per sw match, merged from every landing that has listed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pitchframe.analytics.history import (
    MATCH_STATE_COLUMNS,
    to_match_states,
    combine_match_states,
    deduplicate_snapshots,
)
from pitchframe.functions.keys import league_from_key
from pitchframe.operators.landings import RECORD_ORDER
from pitchframe.readers.sw_matches import parse_matches
from pitchframe.runtime import scratch_scope, spread
from pitchframe.sources.tables import BatchLog, Table


def extract_match_observations(landings: DataFrame) -> DataFrame:
    """Return one snapshot per match from each of the sw season `landings`."""
    return deduplicate_snapshots(
        parse_matches(
            spread(landings), ["matchId", *MATCH_STATE_COLUMNS, *RECORD_ORDER]
        )
    )


class MatchStore:
    """Manages `{out_dir}/matches`, which retains matches even if later pages omit them.

    To avoid double counting, new landings are first logged as a batch in `{out_dir}/sightings`, and
    the table records the last batch merged into it.

    A match stays in the `league` and `shelf` partition where it was first seen. Landings and
    matches are looked up by key, so the cost of a batch is roughly independent of table size.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._log = BatchLog(spark, f"{out_dir}/sightings")
        self._table = Table(spark, f"{out_dir}/matches", ["league", "shelf"])

    def merge(self, landings: DataFrame) -> None:
        """Merge sw season landings in any order, skipping those already processed."""
        self._table.check_layout()
        with scratch_scope(landings.sparkSession):
            known_ids = self._log.rows_with(
                landings.select("landingId"), "landingId BIGINT"
            )
            new_observations = self._log.append(
                extract_match_observations(landings).join(
                    known_ids, "landingId", "left_anti"
                )
            )
        states = to_match_states(
            self._log.read(new_observations.schema, after=self._absorbed())
        )
        updates = self._table.with_shelf(states, ["matchId"])
        updates = updates.withColumn("league", league_from_key("fileKey"))
        self._table.merge(updates, ["matchId"], _combine)
        self._table.remember("absorbed", self._log.next_batch() - 1)

    def read(self) -> DataFrame:
        """Return each match's latest values, first and last seen times, and observation count."""
        return self._table.read().drop("landingId", "batch", "league", "shelf")

    def _absorbed(self) -> int:
        """Return the last batch merged into the table. Scans the table only after a crash."""
        if not self._table.exists():
            return -1
        if (last_merged_batch := self._table.recall("absorbed")) is not None:
            return last_merged_batch
        return self._table.read().selectExpr("coalesce(max(batch), -1)").first()[0]


def _combine(states: DataFrame) -> DataFrame:
    combined = combine_match_states(states, expr("min(struct(shelf, league)) AS home"))
    return combined.selectExpr("* EXCEPT (home)", "home.*")
