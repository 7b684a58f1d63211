"""Alerts on ratings that fall sharply within a day, kept up to date from the feed as it arrives.

An update changes alerts of its own UTC day and the next at most.  Each
micro-batch therefore stores its updates and then judges those days of its titles
anew.  Alerts are kept by title and day, and the latest judgement of a day
replaces earlier ones, so a late update can add, change or withdraw alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenstats.plans.feed import winning_update
from screenstats.sources.feed import FEED_SCHEMA, to_feed_form, utc_day
from screenstats.streaming.batches import compact, read_batches, run_available, write_batch

DAY_MICROS = 86_400_000_000

UPDATES = (
    "tconst string, day date, updated_at timestamp, w struct<updated_at: timestamp, received_at: timestamp, "
    "update_id: bigint, average_rating: float, num_votes: int>"
)
MOMENT = ["tconst", "day", "updated_at"]
ALERTS = "tconst string, day date, batch bigint, alerts array<struct<updated_at: timestamp, average_rating: float, peak_rating: float>>"


def update_merges():
    return [F.max("w").alias("w")]


def alert_merges():
    return [F.max("batch").alias("batch"), F.max_by("alerts", "batch").alias("alerts")]


def judged_days(days: DataFrame, updates: DataFrame, drop: float) -> DataFrame:
    """The ``alerts`` of each title and day in ``days``, from one update for every moment.

    An alert is an update that lies ``drop`` or more below the title's highest
    rating of the 24 hours before it.  No task holds more than two days of a title.
    """
    rated = updates.select("tconst", "day", "updated_at", "w.average_rating").where("average_rating is not null")
    judges = F.explode(F.array("day", F.date_add("day", 1))).alias("judged")
    rated = rated.select("tconst", judges, "day", "updated_at", "average_rating").withColumn("own", F.col("day") == F.col("judged"))
    rated = rated.drop("day").withColumnRenamed("judged", "day").join(days, ["tconst", "day"], "left_semi")
    before = Window.partitionBy("tconst", "day").orderBy(F.unix_micros("updated_at")).rangeBetween(-DAY_MICROS, -1)
    rated = rated.withColumn("peak_rating", F.max("average_rating").over(before))

    def tenths(rating: str):
        return F.col(rating).cast("decimal(4,1)")

    alert = F.col("own") & (tenths("peak_rating") - tenths("average_rating") >= F.lit(drop).cast("decimal(4,1)"))
    found = rated.where(alert).groupBy("tconst", "day").agg(
        F.sort_array(F.collect_list(F.struct("updated_at", "average_rating", "peak_rating"))).alias("alerts")
    )
    return days.join(found, ["tconst", "day"], "left")


def run_rating_drops(
    spark: SparkSession, arrivals: str, out: str, checkpoint: str, *, drop: float = 0.5, fold: bool = True, files_per_trigger: int = 4
) -> None:
    """Bring the alerts below ``out`` up to date with the feed files that arrived since the last run.

    With ``fold``, stored updates and alerts are compacted afterwards.
    """
    written: list[int] = []

    def judge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where("tconst is not null and updated_at is not null").withColumn("day", utc_day("updated_at"))
        write_batch(batch.groupBy(*MOMENT).agg(F.max(winning_update()).alias("w")), f"{out}/updates", batch_id)
        stored = read_batches(spark, f"{out}/updates", UPDATES)
        days = batch.select("tconst", F.explode(F.array("day", F.date_add("day", 1))).alias("day")).distinct()
        alerts = judged_days(days, stored.groupBy(*MOMENT).agg(*update_merges()), drop)
        write_batch(alerts.select("tconst", "day", F.lit(batch_id).cast("long").alias("batch"), "alerts"), f"{out}/alerts", batch_id)
        written.append(batch_id)

    # repeated deliveries are equal, so they need no state of their own
    feed = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals)
    run_available(to_feed_form(feed).writeStream.foreachBatch(judge), checkpoint)
    if fold:
        compact(spark, f"{out}/updates", UPDATES, MOMENT, update_merges(), written)
        compact(spark, f"{out}/alerts", ALERTS, ["tconst", "day"], alert_merges(), written)


def rating_drops(spark: SparkSession, out: str) -> DataFrame:
    """The current alerts: ``tconst``, ``updated_at``, ``average_rating`` and ``peak_rating``."""
    judged = read_batches(spark, f"{out}/alerts", ALERTS).groupBy("tconst", "day").agg(*alert_merges())
    return judged.select("tconst", F.inline("alerts"))
