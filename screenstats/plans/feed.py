"""Batch jobs over the rating update feed.

The winning update of a title (or of a title and day) has the latest
``updated_at``, then the latest ``received_at``, then the largest
``update_id``.  It is found with ``max`` over a struct whose leading fields
are that ordering: an algebraic aggregate that Spark combines map-side, so a
trending title with a large share of all updates never meets one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstats.sources.feed import utc_day

LATE_AFTER_SECONDS = 3600


def winning_update() -> Column:
    """Struct whose maximum is the winning update of a group."""
    return F.struct(
        F.col("updated_at"), F.col("received_at"), F.col("update_id"), F.col("average_rating"), F.col("num_votes")
    )


def dedupe_update_feed(feed: DataFrame) -> DataFrame:
    """One row per delivery (update_id); repeated deliveries collapse."""
    return feed.dropDuplicates(["update_id"])


def feed_lateness_by_day(feed: DataFrame, *, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of arrival: deliveries, late deliveries and the largest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("updated_at")) / 1_000_000
    deliveries = dedupe_update_feed(feed).select(utc_day("received_at").alias("day"), delay.alias("delay"))
    return deliveries.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )


def latest_per_title(feed: DataFrame) -> DataFrame:
    """The winning update of every title in the feed."""
    return feed.groupBy("tconst").agg(F.max(winning_update()).alias("w")).select(
        "tconst",
        F.col("w.average_rating").alias("average_rating"),
        F.col("w.num_votes").alias("num_votes"),
        F.col("w.updated_at").alias("updated_at"),
        F.col("w.received_at").alias("received_at"),
        F.col("w.update_id").alias("update_id"),
    )


#: What decides between two updates of a title, in this order.
UPDATE_ORDER = {"updated_at": "timestamp", "received_at": "timestamp", "update_id": "long"}


def merge_rating_updates(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into a ratings table: every title holds its latest rating.

    ``ratings`` may carry the columns of UPDATE_ORDER from an earlier merge.  An
    update replaces a row only if it comes after the one the row holds, so
    merging the same feed again changes nothing and a correction stays however
    often older deliveries are repeated.  Titles without updates keep their
    row; titles only in the feed are inserted."""
    missing = {c: F.lit(None).cast(kind) for c, kind in UPDATE_ORDER.items() if c not in ratings.columns}
    names = ["average_rating", "num_votes", *UPDATE_ORDER]
    current = ratings.withColumns(missing).select("tconst", F.struct(*names).alias("old"))
    latest = latest_per_title(feed).select("tconst", F.struct(*names).alias("new"))

    def order(side: str) -> Column:
        return F.struct(*(F.col(f"{side}.{c}") for c in UPDATE_ORDER))

    newer = F.col("new").isNotNull() & (F.col("old.updated_at").isNull() | (order("new") > order("old")))
    kept = F.when(newer, F.col("new")).otherwise(F.col("old"))
    return current.join(latest, "tconst", "full").select("tconst", kept.alias("kept")).select("tconst", "kept.*")


def daily_vote_gain(feed: DataFrame) -> DataFrame:
    """Per title and UTC day with updates: the day's closing vote count and
    its gain over the title's previous day with updates.

    Days are aggregated first, so the window per title runs over at most one
    row per calendar day, however many updates a trending title gets."""
    per_day = feed.groupBy("tconst", utc_day("updated_at").alias("day")).agg(F.max(winning_update()).alias("w"))
    prev = F.lag("num_votes").over(Window.partitionBy("tconst").orderBy("day"))
    daily = per_day.select("tconst", "day", F.col("w.num_votes").alias("num_votes"))
    return daily.select("tconst", "day", "num_votes", (F.col("num_votes") - prev).cast("long").alias("gain"))


def trending_titles(feed: DataFrame, titles: DataFrame, *, days: int = 7, k: int = 20) -> DataFrame:
    """The ``k`` titles gaining the most votes over the last ``days`` UTC days
    of the feed (the day of its latest update and the days before it)."""
    last_day = feed.select(F.max(utc_day("updated_at"))).scalar()
    recent = feed.filter(utc_day("updated_at") >= F.date_sub(last_day, days - 1))
    gains = recent.groupBy("tconst").agg((F.max("num_votes") - F.min("num_votes")).cast("long").alias("vote_gain"))
    top = gains.orderBy(F.desc("vote_gain"), F.asc("tconst")).limit(k)
    # At most k titles: filter the titles table by the broadcast top ids so
    # only their names reach the final (small) join.
    names = titles.select("tconst", "primary_title").join(F.broadcast(top.select("tconst")), "tconst", "left_semi")
    return (
        top.join(names, "tconst", "left")
        .select("tconst", "primary_title", "vote_gain")
        .orderBy(F.desc("vote_gain"), F.asc("tconst"))
    )
