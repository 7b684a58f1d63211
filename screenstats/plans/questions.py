"""The catalog report's twenty questions.

Every function takes loaded, *cleaned* tables and returns a lazy DataFrame.
Constants of the report are keyword arguments with the report's defaults.
Shared terms:

* recent: ``start_year >= as_of_year - lookback`` (future years included);
* performer credit: a credit row with category self, actor or actress;
* rated: the title has a ratings row, even one holding NULLs;
* means ignore NULLs and are NULL when every input is NULL.

Ties at a cut are broken by ascending keys so answers are deterministic.
Aggregations run before joins to names wherever the answer allows it, so a
person or series holding a large share of the credits is pre-aggregated on
the map side instead of landing in one join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstats.plans.catalog import is_performer, recent

AGE_BOUNDS = (13, 18, 26, 40, 60)


def _rated(titles: DataFrame, ratings: DataFrame, *title_cols: str) -> DataFrame:
    return titles.select("tconst", *title_cols).join(
        ratings.select("tconst", "average_rating", "num_votes"), "tconst"
    )


def top_recent_genres(
    titles: DataFrame, ratings: DataFrame, *, as_of_year: int | None = None, lookback: int = 5, k: int = 5
) -> DataFrame:
    """The ``k`` genres with the highest mean rating over recent rated titles.

    Each genre element counts once per occurrence; no vote threshold."""
    rated = _rated(titles.filter(recent(as_of_year, lookback)), ratings, "genres")
    per_genre = (
        rated.select(F.explode("genres").alias("genre"), "average_rating")
        .groupBy("genre")
        .agg(F.avg("average_rating").alias("average_rating"))
    )
    return per_genre.orderBy(F.desc_nulls_last("average_rating"), F.asc("genre")).limit(k)


def recent_votes_by_type(
    titles: DataFrame, ratings: DataFrame, *, as_of_year: int | None = None, lookback: int = 5
) -> DataFrame:
    """Mean vote count per title type over recent rated titles (NULL type is a group)."""
    rated = _rated(titles.filter(recent(as_of_year, lookback)), ratings, "title_type")
    return (
        rated.groupBy(F.col("title_type").alias("type"))
        .agg(F.avg("num_votes").alias("average_popularity"))
        .orderBy(F.desc_nulls_last("average_popularity"), F.asc("type"))
    )


def rating_by_adult_flag(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating of rated titles per adult flag."""
    return (
        _rated(titles, ratings, "is_adult")
        .groupBy("is_adult")
        .agg(F.avg("average_rating").alias("average_rating"))
        .orderBy(F.desc_nulls_last("average_rating"), F.asc("is_adult"))
    )


def age_groups(bounds: Sequence[int] = AGE_BOUNDS) -> list[str]:
    """Bracket labels from their lower bounds: '0-12', '13-17', ..., '60+'."""
    labels = [f"0-{bounds[0] - 1}"]
    labels += [f"{lo}-{hi - 1}" for lo, hi in zip(bounds, bounds[1:])]
    return labels + [f"{bounds[-1]}+"]


def cast_age_mix(
    people: DataFrame,
    titles: DataFrame,
    credits: DataFrame,
    *,
    bounds: Sequence[int] = AGE_BOUNDS,
) -> DataFrame:
    """Average number of performer credits per movie in each age bracket.

    Age is the movie's start year minus the performer's birth year (the first
    bracket also takes negative ages).  The divisor is the number of movies
    with at least one such credit in any bracket; credits are not
    deduplicated.  Always one row per bracket: 0.0 for an empty bracket, NULL
    throughout when no movie qualifies.
    """
    movies = titles.filter((F.col("title_type") == "movie") & F.col("start_year").isNotNull())
    born = people.filter(F.col("birth_year").isNotNull()).select("nconst", "birth_year")
    # A person with a huge share of all credits meets one row of the people
    # table, so adaptive execution can split that key over many tasks.
    aged = (
        credits.filter(is_performer())
        .select("tconst", "nconst")
        .join(movies.select("tconst", "start_year"), "tconst")
        .join(born, "nconst")
        .select("tconst", (F.col("start_year") - F.col("birth_year")).alias("age"))
    )
    labels = age_groups(bounds)
    edges = [None, *bounds, None]
    sums = []
    for i in range(len(labels)):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("age") >= lo)
        if hi is not None:
            cond = cond & (F.col("age") < hi)
        sums.append(F.count_if(cond).alias(f"c{i}"))
    totals = aged.agg(*sums, F.countDistinct("tconst").alias("movies"))
    movies_col = F.col("movies")
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("age_group"),
                F.when(movies_col > 0, F.col(f"c{i}") / movies_col).cast("double").alias("avg_num_actors"),
            )
            for i, label in enumerate(labels)
        ]
    )
    return totals.select(F.inline(rows))


def top_movie_per_year(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """The most-voted rated movie of each start year, keeping all ties.

    A year whose votes are all NULL keeps every candidate.  Spark drops lower
    ranks within each task before the shuffle, so a year holding most of the
    movies sends few rows to its window."""
    cand = _rated(
        titles.filter(
            (F.col("title_type") == "movie")
            & F.col("primary_title").isNotNull()
            & F.col("start_year").isNotNull()
        ),
        ratings,
        "primary_title",
        "start_year",
    )
    most_voted = Window.partitionBy("start_year").orderBy(F.desc_nulls_last("num_votes"))
    return (
        cand.withColumn("place", F.rank().over(most_voted))
        .filter(F.col("place") == 1)
        .select("start_year", "primary_title")
        .orderBy(F.desc("start_year"), F.asc("primary_title"))
    )


def mean_seasons(episodes: DataFrame) -> DataFrame:
    """Mean over parents of their highest season number."""
    per_parent = (
        episodes.filter(F.col("parent_tconst").isNotNull() & F.col("season_number").isNotNull())
        .groupBy("parent_tconst")
        .agg(F.max("season_number").alias("seasons"))
    )
    return per_parent.agg(F.avg("seasons").alias("avg_num_seasons"))


def votes_by_credit_count(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean votes of rated titles per number of credit rows of the title."""
    per_title = credits.groupBy("tconst").agg(F.count(F.lit(1)).alias("num_people"))
    return (
        per_title.join(ratings.select("tconst", "num_votes"), "tconst")
        .groupBy("num_people")
        .agg(F.avg("num_votes").alias("average_popularity"))
        .orderBy("num_people")
    )


def top_regions(aliases: DataFrame, *, k: int = 5) -> DataFrame:
    """The ``k`` regions with the most alias rows (rows, not distinct titles)."""
    return (
        aliases.groupBy("region")
        .agg(F.count(F.lit(1)).alias("num_translations"))
        .orderBy(F.desc("num_translations"), F.asc("region"))
        .limit(k)
    )


def top_rated_performers(
    people: DataFrame,
    titles: DataFrame,
    credits: DataFrame,
    ratings: DataFrame,
    *,
    min_votes_above: int = 100,
    min_titles: int = 5,
    k: int = 5,
    title_types: Sequence[str] = ("movie", "tvSeries"),
) -> DataFrame:
    """The ``k`` performers with the highest mean rating over popular movies
    and series (more than ``min_votes_above`` votes), among people with at
    least ``min_titles`` such titles.  A title with a NULL rating still counts.
    """
    popular = _rated(titles.filter(F.col("title_type").isin(*title_types)), ratings).filter(
        F.col("num_votes") > min_votes_above
    )
    pairs = credits.filter(is_performer()).select("tconst", "nconst").distinct()
    per_person = (
        pairs.join(popular.select("tconst", "average_rating"), "tconst")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("titles"), F.avg("average_rating").alias("average_rating"))
        .filter(F.col("titles") >= min_titles)
    )
    named = per_person.join(people.select("nconst", "primary_name"), "nconst")
    return (
        named.orderBy(F.desc_nulls_last("average_rating"), F.asc("nconst"))
        .limit(k)
        .select("primary_name", "average_rating")
    )


RUNTIME_BUCKET = "runtime_minutes(+0-10)"


def rating_by_runtime(titles: DataFrame, ratings: DataFrame, *, width: int = 10) -> DataFrame:
    """Mean rating of rated movies per runtime bucket ``floor(minutes/width)*width``."""
    movies = titles.filter((F.col("title_type") == "movie") & F.col("runtime_minutes").isNotNull())
    bucket = (F.floor(F.col("runtime_minutes") / width) * width).cast("long")
    return (
        _rated(movies, ratings, "runtime_minutes")
        .groupBy(bucket.alias(RUNTIME_BUCKET))
        .agg(F.avg("average_rating").alias("average_rating"))
        .orderBy(RUNTIME_BUCKET)
    )


def mean_episodes_per_season(episodes: DataFrame) -> DataFrame:
    """Mean number of episode rows per (series, season) with numbered episodes."""
    per_season = (
        episodes.filter(
            F.col("parent_tconst").isNotNull()
            & F.col("season_number").isNotNull()
            & F.col("episode_number").isNotNull()
        )
        .groupBy("parent_tconst", "season_number")
        .agg(F.count(F.lit(1)).alias("episodes"))
    )
    return per_season.agg(F.avg("episodes").alias("avg_episodes_in_season"))


def mean_titles_per_performer_year(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Mean number of distinct titles per active (performer, year).

    Titles need a known year and a known type other than ``tvSeries``."""
    pairs = credits.filter(is_performer()).select("tconst", "nconst").distinct()
    dated = titles.filter(
        F.col("start_year").isNotNull()
        & F.col("title_type").isNotNull()
        & (F.col("title_type") != "tvSeries")
    ).select("tconst", "start_year")
    per_year = pairs.join(dated, "tconst").groupBy("nconst", "start_year").agg(F.count(F.lit(1)).alias("n"))
    return per_year.agg(F.avg("n").alias("avg_titles_per_year"))


def movie_votes_by_year(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean vote count of rated movies per known start year, newest first."""
    movies = titles.filter((F.col("title_type") == "movie") & F.col("start_year").isNotNull())
    return (
        _rated(movies, ratings, "start_year")
        .groupBy(F.col("start_year").alias("year"))
        .agg(F.avg("num_votes").alias("average_popularity"))
        .orderBy(F.desc("year"))
    )


def movies_per_year(titles: DataFrame) -> DataFrame:
    """Movies, rated or not, per known start year, newest first; gaps not filled."""
    return (
        titles.filter((F.col("title_type") == "movie") & F.col("start_year").isNotNull())
        .groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("num_films"))
        .orderBy(F.desc("start_year"))
    )


def genre_pairs(genres: Column) -> Column:
    """All (lower, higher) pairs of unequal elements at two positions of an
    array, built inside the row (no self-join): a repeated element pairs once
    per occurrence and equal elements never pair."""
    return F.flatten(
        F.transform(
            genres,
            lambda x, i: F.transform(
                F.filter(genres, lambda y, j: (j > i) & (y != x)),
                lambda y: F.struct(F.least(x, y).alias("genre_1"), F.greatest(x, y).alias("genre_2")),
            ),
        )
    )


def top_genre_pairs(titles: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs of genres on the same title."""
    pairs = titles.select(F.inline(genre_pairs(F.col("genres"))))
    return (
        pairs.groupBy("genre_1", "genre_2")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.desc("frequency"), F.asc("genre_1"), F.asc("genre_2"))
        .limit(k)
    )


def recent_hit_directors(
    people: DataFrame,
    titles: DataFrame,
    crew: DataFrame,
    ratings: DataFrame,
    *,
    as_of_year: int | None = None,
    lookback: int = 5,
    k: int = 10,
) -> DataFrame:
    """Names of the directors (from the crew table) of the ``k`` most-voted
    recent rated movies.  The cut comes first: a movie without directors still
    uses a slot.  Namesakes repeat."""
    movies = titles.filter((F.col("title_type") == "movie") & recent(as_of_year, lookback))
    hits = (
        _rated(movies, ratings)
        .orderBy(F.desc_nulls_last("num_votes"), F.asc("tconst"))
        .limit(k)
        .select("tconst")
    )
    ids = (
        crew.join(F.broadcast(hits), "tconst")
        .select(F.explode("directors").alias("nconst"))
        .distinct()
    )
    return (
        people.join(ids, "nconst", "left_semi")
        .select(F.col("primary_name").alias("name"))
        .orderBy("name")
    )


def longest_running_series(titles: DataFrame, *, k: int = 5) -> DataFrame:
    """The ``k`` ended TV series with the longest span ``end_year - start_year``."""
    ended = titles.filter(
        (F.col("title_type") == "tvSeries")
        & F.col("primary_title").isNotNull()
        & F.col("start_year").isNotNull()
        & F.col("end_year").isNotNull()
    )
    return (
        ended.select(
            "tconst", "primary_title", (F.col("end_year") - F.col("start_year")).alias("duration_years")
        )
        .orderBy(F.desc("duration_years"), F.asc("primary_title"), F.asc("tconst"))
        .limit(k)
        .select("primary_title", "duration_years")
    )


def top_directors_least_voted(
    people: DataFrame, titles: DataFrame, credits: DataFrame, ratings: DataFrame, *, k: int = 5
) -> DataFrame:
    """For the ``k`` directors (director credits) with the highest mean votes,
    one least-voted rated title each (NULL votes first, ties by id).

    Mean and pick come from one aggregation per person; names and titles are
    looked up after the cut, so fewer than ``k`` rows may remain."""
    directed = credits.filter(F.col("category") == "director").select("tconst", "nconst").join(
        ratings.select("tconst", "num_votes"), "tconst"
    )
    pick_key = F.struct(F.col("num_votes").isNotNull(), F.col("num_votes"), F.col("tconst"))
    per_person = directed.groupBy("nconst").agg(
        F.avg("num_votes").alias("mean_votes"), F.min(pick_key).alias("pick")
    )
    top = (
        per_person.orderBy(F.desc_nulls_last("mean_votes"), F.asc("nconst"))
        .limit(k)
        .select("nconst", F.col("pick.tconst").alias("tconst"))
    )
    top = F.broadcast(top)
    return (
        top.join(people.select("nconst", "primary_name"), "nconst")
        .join(titles.select("tconst", "primary_title"), "tconst")
        .select(F.col("primary_name").alias("director_name"), F.col("primary_title").alias("title_name"))
        .orderBy("director_name", "title_name")
    )


def votes_by_alias_count(aliases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean votes of rated titles per number of alias rows (not regions)."""
    per_title = aliases.groupBy(F.col("title_id").alias("tconst")).agg(F.count(F.lit(1)).alias("num_regions"))
    return (
        per_title.join(ratings.select("tconst", "num_votes"), "tconst")
        .groupBy("num_regions")
        .agg(F.avg("num_votes").alias("average_popularity"))
        .orderBy("num_regions")
    )


def top_adult_genres(titles: DataFrame, *, k: int = 5) -> DataFrame:
    """The ``k`` genres with the most adult titles; votes play no part."""
    return (
        titles.filter(F.col("is_adult"))
        .select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("num_titles"))
        .orderBy(F.desc("num_titles"), F.asc("genre"))
        .limit(k)
    )
