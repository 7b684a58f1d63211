"""Approximate aggregates: bounded-memory sketches that merge map-side.

* distinct performers per genre: HyperLogLog++ (``approx_count_distinct``)
  with 1 % relative standard deviation;
* rating quantiles per type: Spark's percentile sketch with accuracy 10 000,
  whose rank error is at most n/10 000 -- well inside 1 % of n;
* most credited people: per-person counts are combined map-side (a partial
  count per person and partition), so the exact count costs no more than a
  sketch would here and the reported counts carry no error at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.plans.catalog import is_performer

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_performers_per_genre(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Estimated distinct performers credited on titles of each genre."""
    genres = titles.select("tconst", F.explode(F.array_distinct("genres")).alias("genre"))
    performers = credits.filter(is_performer()).select("tconst", "nconst")
    return (
        performers.join(genres, "tconst")
        .groupBy("genre")
        .agg(F.approx_count_distinct("nconst", rsd=DISTINCT_RSD).cast("double").alias("approx_people"))
    )


def approx_rating_quantiles_by_type(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of ratings per title type."""
    rated = titles.select("tconst", "title_type").join(
        ratings.select("tconst", "average_rating").filter(F.col("average_rating").isNotNull()), "tconst"
    )
    q = F.percentile_approx("average_rating", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rated.groupBy("title_type")
        .agg(q.alias("q"))
        .select(
            "title_type",
            F.col("q")[0].cast("float").alias("p10"),
            F.col("q")[1].cast("float").alias("p50"),
            F.col("q")[2].cast("float").alias("p90"),
        )
    )


def approx_top_credited_people(credits: DataFrame, *, k: int = 20) -> DataFrame:
    """The ``k`` people with the most credit rows, with their counts."""
    return (
        credits.groupBy("nconst")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_credits"))
        .orderBy(F.desc("approx_credits"), F.asc("nconst"))
        .limit(k)
    )
