"""The movie chart on every day of the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenstats.plans.feed import winning_update
from screenstats.plans.rankings import vote_weighted
from screenstats.sources.feed import utc_day

#: Comes before every day of the feed.
START = "0001-01-01"


def ratings_by_day(titles: DataFrame, ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Movies' ratings and votes at the end of days: ``tconst``, ``since``, ``until`` (exclusive) and the values.

    Before its first update, a movie has the values of ``ratings``.
    """
    values = F.struct("average_rating", "num_votes")
    movies = titles.where("title_type = 'movie'").select("tconst").distinct()
    last = feed.groupBy("tconst", utc_day("updated_at").alias("since")).agg(F.max(winning_update()).alias("last"))
    closing = last.select("tconst", "since", F.struct("last.average_rating", "last.num_votes").alias("state"))
    before = ratings.groupBy("tconst").agg(F.max(values).alias("state")).select("tconst", F.to_date(F.lit(START)).alias("since"), "state")
    until = F.lead("since").over(Window.partitionBy("tconst").orderBy("since"))
    states = closing.unionByName(before).join(movies, "tconst", "left_semi").withColumn("until", until)
    return states.select("tconst", "since", "until", "state.*")


def mean_by_day(states: DataFrame, days: DataFrame) -> DataFrame:
    """The ``day``s after START, in order by ``number``, with the mean rating of all movies rated by then.

    Only changes are added up, so a movie costs nothing on days without an update.
    """
    # decimals have the same sum in any order
    rating = F.col("average_rating").cast("double").cast("decimal(20,16)")

    def change(day: str, sign: int):
        return F.struct(F.col(day).alias("day"), (sign * rating).cast("decimal(20,16)").alias("rating"), F.lit(sign).alias("movies"))

    changes = states.where("average_rating is not null").select(F.inline(F.array(change("since", 1), change("until", -1))))
    changes = changes.where("day is not null").unionByName(days, allowMissingColumns=True)
    changes = changes.groupBy("day").agg(F.sum("rating").alias("rating"), F.sum("movies").alias("movies"))
    so_far = Window.orderBy("day")  # one row per calendar day
    mean = F.try_divide(F.sum("rating").over(so_far).cast("double"), F.sum("movies").over(so_far))
    return changes.select("day", F.row_number().over(so_far).alias("number"), mean.alias("mean")).where(F.col("day") > F.to_date(F.lit(START)))


def daily_movie_chart(titles: DataFrame, ratings: DataFrame, feed: DataFrame, *, m: int = 25000, k: int = 250) -> DataFrame:
    """The ``k`` best movies by vote-weighted rating at the end of every UTC day with updates.

    ``previous_rank`` is the movie's rank on the day before among those days, NULL
    if it was not charted.  Late updates count on the day they are about.
    """
    feed = feed.where("updated_at is not null")
    states = ratings_by_day(titles, ratings, feed)
    days = mean_by_day(states, feed.select(utc_day("updated_at").alias("day")).distinct())
    calendar = F.broadcast(days.agg(F.collect_list(F.struct("day", "number", "mean")).alias("calendar")))

    def holds(at):
        return (at["day"] >= F.col("since")) & (F.col("until").isNull() | (at["day"] < F.col("until")))

    charted = states.where((F.col("num_votes") >= m) & F.col("average_rating").isNotNull()).join(calendar)
    charted = charted.select("tconst", "average_rating", "num_votes", F.inline(F.filter("calendar", holds)))
    charted = charted.withColumn("weighted_rating", vote_weighted(m, F.col("mean")))
    best = Window.partitionBy("day").orderBy(F.desc("weighted_rating"), "tconst")
    charts = charted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    history = Window.partitionBy("tconst").orderBy("number")
    yesterday = F.lag("number").over(history) == F.col("number") - 1
    previous = F.when(yesterday, F.lag("rank").over(history)).alias("previous_rank")
    return charts.select("day", "rank", "tconst", "num_votes", "weighted_rating", previous)
