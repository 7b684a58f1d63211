"""People: careers, directors, professions, known-for titles and namesakes.

People are the skewed key of the catalog (one talk-show host alone can hold a
tenth of all credit rows), so every per-person answer is aggregated before it
is joined to the people table: partial aggregation combines a hot person's
rows map-side, and the join then sees one row per person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.functions.text import normalised


def person_career_span(credits: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """First and last credited year, distinct titles and span per credited person."""
    dated = titles.filter(F.col("start_year").isNotNull()).select("tconst", "start_year")
    per_person = (
        credits.select("tconst", "nconst")
        .join(dated, "tconst")
        .groupBy("nconst")
        .agg(
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
            F.countDistinct("tconst").alias("num_titles"),
        )
    )
    names = people.select("nconst", "primary_name")
    return per_person.join(names, "nconst", "left").select(
        "nconst",
        "primary_name",
        "first_year",
        "last_year",
        "num_titles",
        (F.col("last_year") - F.col("first_year")).alias("span_years"),
    )


def director_filmography(crew: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per crew-table director: movies, rated movies, mean rating, total votes."""
    directed = crew.select("tconst", F.explode("directors").alias("nconst")).distinct()
    movies = titles.filter(F.col("title_type") == "movie").select("tconst").distinct()
    rated = ratings.select("tconst", "average_rating", "num_votes", F.lit(1).alias("rated"))
    joined = directed.join(movies, "tconst").join(rated, "tconst", "left")
    return joined.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("rated").alias("rated_movies"),
        F.avg("average_rating").alias("mean_rating"),
        F.coalesce(F.sum(F.coalesce("num_votes", F.lit(0))), F.lit(0)).cast("long").alias("total_votes"),
    )


def profession_counts(people: DataFrame, credits: DataFrame) -> DataFrame:
    """Per listed profession: people claiming it and how many of them have a credit."""
    claims = people.select("nconst", F.explode("primary_profession").alias("profession")).distinct()
    credited = credits.select("nconst").distinct().withColumn("credited", F.lit(1))
    return (
        claims.join(credited, "nconst", "left")
        .groupBy("profession")
        .agg(F.count(F.lit(1)).alias("people"), F.count("credited").alias("credited"))
    )


def known_for_ratings(people: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per person with known-for titles: how many exist, how many are rated,
    and their mean rating."""
    known = (
        people.filter(F.col("known_for_titles").isNotNull())
        .select("nconst", F.explode_outer(F.array_distinct("known_for_titles")).alias("tconst"))
        .distinct()
    )
    found = titles.select("tconst").distinct().withColumn("found", F.lit(1))
    rated = ratings.select("tconst", "average_rating", F.lit(1).alias("rated"))
    return (
        known.join(found, "tconst", "left")
        .join(rated, "tconst", "left")
        .groupBy("nconst")
        .agg(
            F.count("tconst").alias("known_for"),
            F.count("found").alias("found"),
            F.count("rated").alias("rated"),
            F.avg("average_rating").alias("mean_rating"),
        )
    )


def crew_credit_agreement(crew: DataFrame, credits: DataFrame) -> DataFrame:
    """Per title, directors named in the crew table against director credits."""
    listed = crew.select("tconst", F.explode("directors").alias("nconst")).distinct().withColumn("a", F.lit(1))
    credited = (
        credits.filter(F.col("category") == "director")
        .select("tconst", "nconst")
        .distinct()
        .withColumn("p", F.lit(1))
    )
    both = listed.join(credited, ["tconst", "nconst"], "full")
    return both.groupBy("tconst").agg(
        F.count_if(F.col("a").isNotNull() & F.col("p").isNotNull()).alias("in_both"),
        F.count_if(F.col("a").isNotNull() & F.col("p").isNull()).alias("crew_only"),
        F.count_if(F.col("a").isNull() & F.col("p").isNotNull()).alias("credits_only"),
    )


def credits_by_category_year(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Credit rows and distinct people per credit category and title start year."""
    return (
        credits.select("tconst", "nconst", "category")
        .join(titles.select("tconst", "start_year"), "tconst")
        .groupBy("category", "start_year")
        .agg(F.count(F.lit(1)).alias("credits"), F.countDistinct("nconst").alias("people"))
    )


def people_namesakes(people: DataFrame) -> DataFrame:
    """Groups of two or more distinct people sharing a normalised name and
    birth year: candidates for duplicate entries.

    Ids are gathered as sets, which are combined map-side.  Blank names are
    told apart only after grouping, in one test with the group's size: a filter
    on the name alone would be moved below and normalise every name twice."""
    keyed = people.filter(F.col("primary_name").isNotNull()).select(
        normalised("primary_name").alias("name_key"), "birth_year", "nconst"
    )
    groups = keyed.groupBy("name_key", "birth_year").agg(F.array_sort(F.collect_set("nconst")).alias("nconsts"))
    size = F.size("nconsts").cast("bigint")
    return groups.filter(F.when(F.col("name_key") != "", size) >= 2).select(
        "name_key", "birth_year", size.alias("people"), "nconsts"
    )
