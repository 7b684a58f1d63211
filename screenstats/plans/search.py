"""Text over titles: word frequencies and phrase search on normalised text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.functions.text import normalise, normalised, words


def title_word_frequency(titles: DataFrame, *, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of normalised primary titles, with the
    number of distinct titles holding each."""
    tokens = titles.filter(F.col("primary_title").isNotNull()).select(
        "tconst", F.explode(words(normalised("primary_title"))).alias("word")
    )
    return (
        tokens.groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("tconst").alias("titles"))
        .orderBy(F.desc("occurrences"), F.asc("word"))
        .limit(k)
    )


def title_search_keys(titles: DataFrame, aliases: DataFrame) -> DataFrame:
    """The normalised text of every primary and alias title, once per title.

    ``is_primary`` tells whether the primary title has the key, and
    ``alias_rows`` how many alias rows do.  Equal texts of a title are counted
    before they are normalised.
    """
    primary = titles.select("tconst", F.col("primary_title").alias("text"), F.lit(True).alias("is_primary"), F.lit(0).alias("alias_rows"))
    other = aliases.select(F.col("title_id").alias("tconst"), F.col("title").alias("text"), F.lit(False).alias("is_primary"), F.lit(1).alias("alias_rows"))

    def counted(rows: DataFrame, text: str) -> DataFrame:
        return rows.groupBy("tconst", text).agg(F.max("is_primary").alias("is_primary"), F.sum("alias_rows").alias("alias_rows"))

    texts = counted(primary.unionByName(other).where("text is not null"), "text")
    return counted(texts.withColumn("text_key", normalised("text")), "text_key")


def title_search(titles: DataFrame, keys: DataFrame, phrase: str) -> DataFrame:
    """Titles whose normalised primary title or any normalised alias title
    contains the normalised ``phrase``, found in the stored ``keys``."""
    needle = normalise(phrase)
    if not needle:
        raise ValueError("the search phrase is empty after normalising")
    hits = keys.where(F.contains("text_key", F.lit(needle))).groupBy("tconst")
    hits = hits.agg(F.max("is_primary").alias("via_primary"), F.sum("alias_rows").alias("matching_aliases"))
    return titles.select("tconst", "primary_title").join(hits, "tconst")
