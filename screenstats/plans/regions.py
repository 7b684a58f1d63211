"""Regional aliases: coverage per region and language, and restated titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.functions.text import normalised


def region_language_counts(aliases: DataFrame) -> DataFrame:
    """Alias rows and distinct titles per (region, language)."""
    return aliases.groupBy("region", "language").agg(
        F.count(F.lit(1)).alias("aliases"), F.countDistinct("title_id").alias("titles")
    )


def alias_title_matches(aliases: DataFrame, titles: DataFrame) -> DataFrame:
    """Per region: alias rows, rows whose normalised title equals the title's
    normalised primary title, and rows exactly equal to it.

    Each primary title is normalised once, on the titles side of the join."""
    primary = titles.select(
        F.col("tconst").alias("title_id"), "primary_title", normalised("primary_title").alias("primary_key")
    )
    joined = aliases.select("title_id", "region", "title").join(primary, "title_id")
    with_key = joined.withColumn("alias_key", normalised("title"))
    return with_key.groupBy("region").agg(
        F.count(F.lit(1)).alias("aliases"),
        F.count_if(F.col("alias_key") == F.col("primary_key")).alias("same_as_primary"),
        F.count_if(F.col("title") == F.col("primary_title")).alias("exact_same"),
    )
