"""TV series: summaries, season rating trends and episode numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def series_summary(titles: DataFrame, episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series: episode rows, distinct seasons, rated episodes and their mean rating.

    Episodes are aggregated per parent before meeting the series table, so a
    long-running series is combined map-side."""
    rated = ratings.select("tconst", "average_rating", F.lit(1).alias("rated"))
    per_parent = (
        episodes.select("tconst", "parent_tconst", "season_number")
        .join(rated, "tconst", "left")
        .groupBy(F.col("parent_tconst").alias("tconst"))
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.countDistinct("season_number").alias("seasons"),
            F.count("rated").alias("rated_episodes"),
            F.avg("average_rating").alias("mean_episode_rating"),
        )
    )
    series = titles.filter(F.col("title_type").isin(*SERIES_TYPES)).select("tconst", "primary_title")
    zero = F.lit(0).cast("long")
    return series.join(per_parent, "tconst", "left").select(
        "tconst",
        "primary_title",
        F.coalesce("episodes", zero).alias("episodes"),
        F.coalesce("seasons", zero).alias("seasons"),
        F.coalesce("rated_episodes", zero).alias("rated_episodes"),
        "mean_episode_rating",
    )


def season_rating_trend(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean episode rating per (series, season) and its change from the
    series' next lower season.  The window runs over one row per season."""
    per_season = (
        episodes.filter(F.col("season_number").isNotNull())
        .select("tconst", "parent_tconst", "season_number")
        .join(ratings.select("tconst", "average_rating"), "tconst", "left")
        .groupBy("parent_tconst", "season_number")
        .agg(F.count(F.lit(1)).alias("episodes"), F.avg("average_rating").alias("mean_rating"))
    )
    prev = F.lag("mean_rating").over(Window.partitionBy("parent_tconst").orderBy("season_number"))
    return per_season.select(
        "parent_tconst", "season_number", "episodes", "mean_rating", (F.col("mean_rating") - prev).alias("rating_change")
    )


def episode_numbering_gaps(episodes: DataFrame) -> DataFrame:
    """Per (series, season): highest episode number, distinct numbers, numbers
    missing from 1 to the highest, and repeated rows."""
    numbered = episodes.filter(F.col("season_number").isNotNull() & F.col("episode_number").isNotNull())
    agg = numbered.groupBy("parent_tconst", "season_number").agg(
        F.max("episode_number").alias("max_episode"),
        F.countDistinct("episode_number").alias("numbered"),
        F.count_distinct(F.when(F.col("episode_number") >= 1, F.col("episode_number"))).alias("in_range"),
        F.count(F.lit(1)).alias("rows"),
    )
    missing = F.greatest(F.col("max_episode").cast("long"), F.lit(0).cast("long")) - F.col("in_range")
    return agg.select(
        "parent_tconst",
        "season_number",
        "max_episode",
        "numbered",
        missing.alias("missing"),
        (F.col("rows") - F.col("numbered")).alias("repeated"),
    )


def series_gap_years(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Per series: first and last start year of its episodes, the years with
    episodes, and the years between first and last without any (hiatuses).

    Episodes are reduced to distinct (series, year) pairs before counting, so
    a long-running series reaches the final aggregation as one row per year."""
    dated = episodes.select("tconst", "parent_tconst").join(
        titles.filter(F.col("start_year").isNotNull()).select("tconst", "start_year"), "tconst"
    )
    years = dated.select("parent_tconst", "start_year").distinct()
    return years.groupBy("parent_tconst").agg(
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
        F.count(F.lit(1)).alias("active_years"),
    ).select(
        "parent_tconst",
        "first_year",
        "last_year",
        "active_years",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("active_years")).cast("long").alias("gap_years"),
    )
