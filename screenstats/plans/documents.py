"""One nested document per title, for search indexes and title pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenstats.plans.catalog import Catalog


def _sorted_set(*columns: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(*columns)))


def title_documents(catalog: Catalog) -> DataFrame:
    """Every title with its rating, place in a series, directors, credits and aliases.

    Lists are empty where there is nothing to list.  Directors keep their order
    and repeats; credits and aliases are distinct and sorted field by field.
    Names are looked up once per credit, before rows are gathered by title.
    """
    names = catalog.people.select("nconst", F.col("primary_name").alias("name")).dropDuplicates(["nconst"])
    crew = catalog.crew.dropDuplicates(["tconst"]).select("tconst", F.posexplode("directors").alias("place", "nconst"))
    directors = crew.join(names, "nconst", "left").groupBy("tconst")
    directors = directors.agg(F.sort_array(F.collect_list(F.struct("place", "nconst", "name"))).alias("directors"))
    directors = directors.withColumn(
        "directors", F.transform("directors", lambda d: F.struct(d["nconst"].alias("nconst"), d["name"].alias("name")))
    )
    credits = catalog.credits.select("tconst", "ordering", "nconst", "category", "characters").join(names, "nconst", "left")
    credits = credits.groupBy("tconst").agg(_sorted_set("ordering", "nconst", "name", "category", "characters").alias("credits"))
    aliases = catalog.aliases.groupBy(F.col("title_id").alias("tconst")).agg(_sorted_set("region", "title").alias("aliases"))

    found = catalog.titles.select("tconst", "title_type", "primary_title", "start_year", "genres").dropDuplicates(["tconst"])
    for table in (catalog.ratings, catalog.episodes):
        found = found.join(table.dropDuplicates(["tconst"]), "tconst", "left")
    for table in (directors, credits, aliases):
        found = found.join(table, "tconst", "left")
        name = table.columns[-1]
        found = found.withColumn(name, F.coalesce(name, F.array().cast(table.schema[name].dataType)))
    return found
