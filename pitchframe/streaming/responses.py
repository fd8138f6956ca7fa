"""Extract payloads from incoming responses and track the downloader's hourly failure rate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pitchframe.functions.values import utc_hour
from pitchframe.operators.extract import extract_payloads, with_outcome
from pitchframe.runtime import materialize_lookup
from pitchframe.sources.compaction import LogSummary
from pitchframe.sources.tables import BatchLog
from pitchframe.streaming.base import start_batches

_HOURLY_SCHEMA = (
    "feed STRING, hourStart TIMESTAMP, responses BIGINT, rejected BIGINT, items BIGINT"
)


def extract_responses(
    responses: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each response once to `{out_dir}/payloads`, partitioned by `outcome`.

    The `rejected` partition quarantines invalid responses with their body and rejection reason.
    """
    BatchLog(responses.sparkSession, f"{out_dir}/payloads").check_layout()
    process_batch = partial(apply_responses, out_dir)
    return start_batches(
        responses.writeStream, process_batch, f"{out_dir}/payloads", every
    )


def apply_responses(out_dir: str, responses: DataFrame, batch: int) -> None:
    """Append the responses not seen in earlier batches, and their counts per feed and hour.

    Duplicates are looked up by id in the table's index. This avoids the unbounded in-memory state
    of streaming deduplication without a watermark.
    """
    spark = responses.sparkSession
    payload_log = BatchLog(spark, f"{out_dir}/payloads", ["outcome"])
    existing_ids = materialize_lookup(
        payload_log.rows_with(responses.select("responseId"), "responseId BIGINT")
    )
    new_responses = responses.join(existing_ids, "responseId", "left_anti")
    appended_df = payload_log.append(
        with_outcome(extract_payloads(new_responses)), batch
    )
    counts = appended_df.groupBy("feed", utc_hour("fetchedAt").alias("hourStart")).agg(
        expr("count(*) AS responses"),
        expr("count(error) AS rejected"),
        expr("coalesce(sum(items), 0) AS items"),
    )
    hourly_summary = _hourly_counts(spark, out_dir)
    hourly_summary.log.append(counts, batch)
    hourly_summary.catch_up()


def hourly_failure_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return total, accepted, rejected and item counts and the reject rate per feed and UTC hour.

    Reads a bounded number of batches however long the stream has run, and can run alongside it.
    """
    counts = _hourly_counts(spark, out_dir).read()
    return counts.selectExpr(
        *(
            "feed",
            "hourStart",
            "responses",
            "responses - rejected AS accepted",
            "rejected",
        ),
        *("rejected / responses AS rejectRate", "items"),
    )


def _hourly_counts(spark: SparkSession, out_dir: str) -> LogSummary:
    def sum_counts(counts: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in ("responses", "rejected", "items")
        )
        return counts.groupBy("feed", "hourStart").agg(*totals)

    return LogSummary(BatchLog(spark, f"{out_dir}/hourly"), _HOURLY_SCHEMA, sum_counts)
