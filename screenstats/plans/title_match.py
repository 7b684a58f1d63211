"""Titles of an outside list, known by name and year, matched to title ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.functions.text import normalised

#: Stands for every year in a candidate's key; no title has it.
ANY_YEAR = -(2**31)


def candidates(titles: DataFrame, aliases: DataFrame, ratings: DataFrame) -> DataFrame:
    """How many titles have a name in a year, and in any year, and the one with the most votes.

    One row per normalised name and year, so that a name that thousands of titles
    share costs an entry of the list no more than any other.
    """
    names = titles.select("tconst", F.explode(F.array("primary_title", "original_title")).alias("name"))
    names = names.unionByName(aliases.select(F.col("title_id").alias("tconst"), F.col("title").alias("name")))
    names = names.where("name is not null").distinct().select("tconst", normalised("name").alias("name")).where("name != ''")
    votes = ratings.groupBy("tconst").agg(F.max("num_votes").alias("num_votes"))
    known = names.distinct().join(titles.select("tconst", "start_year").distinct(), "tconst").join(votes, "tconst", "left")
    years = F.array_compact(F.array(F.lit(ANY_YEAR), "start_year"))
    order = F.struct(-F.coalesce("num_votes", F.lit(-1)), "tconst")
    return (
        known.withColumn("year", F.explode(years))
        .groupBy("name", "year")
        .agg(F.count_distinct("tconst").alias("candidates"), F.min_by("tconst", order).alias("tconst"))
    )


def match_titles(entries: DataFrame, titles: DataFrame, aliases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each entry with the number of titles it may mean and the most voted of them.

    ``entries`` has ``listed_title`` and ``listed_year``, besides columns that are
    kept.  Names match by their normalised form, as primary, original or alias
    title; a missing year fits every year.
    """
    wanted = entries.withColumn("name", normalised("listed_title"))
    wanted = wanted.withColumn("year", F.coalesce("listed_year", F.lit(ANY_YEAR)))
    found = wanted.join(candidates(titles, aliases, ratings), ["name", "year"], "left")
    return found.select(*entries.columns, F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "tconst")
