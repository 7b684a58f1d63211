"""Streaming jobs over the rating update feed.

The feed arrives as Parquet files in a folder.  Repeated deliveries are
dropped with Spark's streaming deduplication keyed by update_id, whose state
lives in the query checkpoint and is spread over the state-store partitions.
No watermark bounds it, because late deliveries count however late they
arrive; with a known bound on redelivery delay, a watermark plus
``dropDuplicatesWithinWatermark`` would cap that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstats.plans.feed import winning_update
from screenstats.sources.feed import FEED_SCHEMA, to_feed_form
from screenstats.streaming.batches import compact, read_batches, run_available, write_batch

LATEST_PARTS = (
    "tconst string, w struct<updated_at: timestamp, received_at: timestamp, update_id: bigint, "
    "average_rating: float, num_votes: int>, deliveries bigint"
)
HOURLY_PARTS = "window_start timestamp, tconst string, updates bigint"


def feed_stream(spark: SparkSession, arrivals: str, *, files_per_trigger: int = 4) -> DataFrame:
    """The feed folder read incrementally, repeated deliveries dropped."""
    raw = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals)
    return to_feed_form(raw).dropDuplicates(["update_id"])


def latest_merges():
    return [F.max("w").alias("w"), F.sum("deliveries").alias("deliveries")]


def run_latest_ratings(
    spark: SparkSession, arrivals: str, out: str, checkpoint: str, *, fold: bool = True, **kw
) -> None:
    """Upsert newly arrived deliveries into the latest-rating table at ``out``.

    Per micro-batch, the new deliveries of each title are reduced to their
    winning update and count; these partial rows are keyed by tconst and
    merged by ``max`` / ``sum``, and with ``fold`` the batches are compacted
    into one row per title after the run."""

    written: list[int] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("tconst").agg(
            F.max(winning_update()).alias("w"), F.count(F.lit(1)).alias("deliveries")
        )
        write_batch(part, out, batch_id)
        written.append(batch_id)

    run_available(feed_stream(spark, arrivals, **kw).writeStream.foreachBatch(upsert), checkpoint)
    if fold:
        compact(spark, out, LATEST_PARTS, ["tconst"], latest_merges(), written)


def latest_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The table keyed by tconst: latest rating, votes and event time, and deliveries."""
    parts = read_batches(spark, out, LATEST_PARTS)
    return parts.groupBy("tconst").agg(*latest_merges()).select(
        "tconst",
        F.col("w.average_rating").alias("average_rating"),
        F.col("w.num_votes").alias("num_votes"),
        F.col("w.updated_at").alias("updated_at"),
        F.col("deliveries").cast("long").alias("deliveries"),
    )


def run_hourly_activity(
    spark: SparkSession, arrivals: str, out: str, checkpoint: str, *, fold: bool = True, **kw
) -> None:
    """Record, per micro-batch, new deliveries per (event hour, title); with
    ``fold`` the batches are compacted after the run."""

    written: list[int] = []

    def record(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(F.window("updated_at", "1 hour").start.alias("window_start"), "tconst").agg(
            F.count(F.lit(1)).alias("updates")
        )
        write_batch(part, out, batch_id)
        written.append(batch_id)

    run_available(feed_stream(spark, arrivals, **kw).writeStream.foreachBatch(record), checkpoint)
    if fold:
        compact(
            spark, out, HOURLY_PARTS, ["window_start", "tconst"], [F.sum("updates").alias("updates")], written
        )


def hourly_activity(spark: SparkSession, out: str) -> DataFrame:
    """Updates and distinct titles per whole UTC hour of event time."""
    parts = read_batches(spark, out, HOURLY_PARTS)
    return parts.groupBy("window_start").agg(
        F.sum("updates").cast("long").alias("updates"), F.countDistinct("tconst").alias("titles")
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "updates",
        "titles",
    )
