"""Ratings over time: every title's rating and vote count as validity intervals.

The stored history keeps two tables in each release: ``updates``, the update that
counts at every moment of a title, and ``history``, the intervals that follow
from them.  Equal neighbouring states are one interval, so a late update can only
be placed with the updates themselves: it may split an interval, or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenstats.session import cut_lineage
from screenstats.sinks.releases import current_release, publish
from screenstats.sources.feed import utc_day

MOMENT = ("tconst", "updated_at")
VALUES = ("average_rating", "num_votes")


def counting_updates(updates: DataFrame) -> DataFrame:
    """Of the updates of a title at one moment, the one received last, then with the largest id."""
    best = F.max(F.struct("received_at", "update_id", *VALUES)).alias("best")
    return updates.groupBy(*MOMENT).agg(best).select(*MOMENT, "best.*")


def intervals(updates: DataFrame) -> DataFrame:
    """Validity intervals from one update for each title and moment.

    Days are linked by their last and first states alone, so the updates of a
    trending title never meet in one task.
    """
    updates = updates.withColumn("day", utc_day("updated_at")).withColumn("state", F.struct(*VALUES))
    days = Window.partitionBy("tconst").orderBy("day")
    within = Window.partitionBy("tconst", "day").orderBy("updated_at")

    ends = updates.groupBy("tconst", "day").agg(F.max_by("state", "updated_at").alias("last"))
    ends = ends.select("tconst", "day", F.lag("last").over(days).alias("yesterday"))
    before = F.when(F.row_number().over(within) == 1, F.col("yesterday")).otherwise(F.lag("state").over(within))
    changes = updates.join(ends, ["tconst", "day"]).withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))

    starts = changes.groupBy("tconst", "day").agg(F.min("updated_at").alias("first"))
    starts = starts.select("tconst", "day", F.lead("first").over(days).alias("next_day"))
    valid_to = F.coalesce(F.lead("updated_at").over(within), "next_day")
    return changes.join(starts, ["tconst", "day"]).select(
        "tconst", F.col("updated_at").alias("valid_from"), valid_to.alias("valid_to"), *VALUES
    )


def apply_to_history(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    """Add a delivery of the feed to the history stored below ``root`` and return the history.

    Deliveries may come in any order and more than once.  Only titles with an
    update that the history lacks get new intervals; without one, no new release
    is written.
    """
    folder = current_release(spark, root)
    delivered = counting_updates(feed)
    if folder is None:
        delivered = cut_lineage(delivered, "rating-updates")
        folder = publish(spark, root, {"updates": delivered, "history": intervals(delivered)})
        return spark.read.parquet(f"{folder}/history")
    stored, history = (spark.read.parquet(f"{folder}/{name}") for name in ("updates", "history"))
    merged = counting_updates(stored.unionByName(delivered))
    new = cut_lineage(merged.join(stored.select(*MOMENT, "update_id"), [*MOMENT, "update_id"], "left_anti"), "new-updates")
    if new.isEmpty():
        return history
    titles = new.select("tconst").distinct()
    kept = stored.join(new, list(MOMENT), "left_anti").unionByName(new.select(stored.columns))
    changed = intervals(kept.join(titles, "tconst", "left_semi"))
    history = history.join(titles, "tconst", "left_anti").unionByName(changed)
    folder = publish(spark, root, {"updates": kept, "history": history})
    return spark.read.parquet(f"{folder}/history")
