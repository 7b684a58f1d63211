"""Forecasts of vote counts from the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.plans.rating_history import counting_updates

#: Days of updates after which a title's own growth counts as much as that of all titles.
OWN_GROWTH_DAYS = 1.0


def vote_forecast(feed: DataFrame, *, days: int = 30) -> DataFrame:
    """Each title's latest votes, and those expected ``days`` after the feed's end.

    Votes grow by a steady number a day: the slope of the title's own updates,
    drawn toward the mean of all titles the shorter the time they span.  A title
    whose latest votes are unknown goes on from the last known ones, or from none.
    """
    day = F.unix_micros("updated_at") / 86_400_000_000
    updates = counting_updates(feed.where("updated_at is not null")).select("tconst", "num_votes", day.alias("day"))
    known = F.when(F.col("num_votes").isNotNull(), F.col("day"))
    titles = updates.groupBy("tconst").agg(
        F.max_by("num_votes", "day").alias("num_votes"),
        F.max_by("num_votes", known).alias("known_votes"),
        F.max("day").alias("end"),
        F.coalesce(F.max(known), F.max("day")).alias("last_day"),
        F.coalesce(F.max(known) - F.min(known), F.lit(0.0)).alias("span"),
        F.regr_slope(F.col("num_votes").cast("double"), "day").alias("slope"),
    )
    slope = F.when(F.col("span") > 0, F.col("slope"))
    weight = F.col("span") / (F.col("span") + OWN_GROWTH_DAYS)
    titles = titles.select("*", F.coalesce(weight * slope, F.lit(0.0)).alias("own"), weight.alias("weight"))
    overall = titles.agg(
        F.max("end").alias("feed_end"), F.coalesce(F.try_divide(F.sum("own"), F.sum("weight")), F.lit(0.0)).alias("growth")
    )
    growth = F.col("own") + (1 - F.col("weight")) * F.col("growth")
    votes = F.coalesce("known_votes", F.lit(0)) + growth * (F.col("feed_end") + days - F.col("last_day"))
    return titles.join(F.broadcast(overall)).select("tconst", "num_votes", F.greatest(votes, F.lit(0.0)).alias("forecast_votes"))
