"""Characters named in the credits, over all people who played them."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenstats.functions.text import normalise
from screenstats.plans.catalog import performer_credits


def character_keys(text: str) -> list[str]:
    """Normalised names in a JSON array of strings; none for any other text."""
    try:
        names = json.loads(text)
    except (ValueError, RecursionError):
        return []
    if not isinstance(names, list) or not all(isinstance(name, str) for name in names):
        return []
    # an escaped half of a surrogate pair is no character
    keys = {normalise(name.encode("utf-8", "replace").decode()) for name in names}
    return sorted(keys - {""})


@F.pandas_udf(T.ArrayType(T.StringType()))
def _character_keys(texts: pd.Series) -> pd.Series:
    return texts.map(character_keys)


def character_portrayals(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Per character: distinct people and titles, with the titles' first and last year.

    Characters are the same if their normalised names are equal.  Titles missing
    from ``titles`` count, but have no year.
    """
    named = performer_credits(credits).where("characters is not null").select("tconst", "nconst", "characters").distinct()
    played = named.select("tconst", "nconst", F.explode(_character_keys("characters")).alias("character_key"))
    return (
        played.join(titles.select("tconst", "start_year"), "tconst", "left")
        .groupBy("character_key")
        .agg(
            F.count_distinct("nconst").alias("performers"),
            F.count_distinct("tconst").alias("titles"),
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
        )
    )
