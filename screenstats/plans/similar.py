"""Movies that resemble each other by their people and genres.

A feature weighs more the fewer movies have it, and the similarity of two movies
is the cosine of their weighted features.  Pairs come from an inverted index.
Movies that share a rare feature are all compared.  Frequent ones, such as a
genre that most movies have, would pair nearly everything, but what two movies
gain from sharing nothing else has a bound: among all movies with the same shared
set, those with the least weight of their own are the most similar.  So for each
set of frequent features only those few are kept as candidates, and a movie meets
only those that can still reach its list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenstats.session import cut_lineage

#: Movies that may share a feature before it counts as frequent.
FREQUENT = 100
#: Frequent features that a shared set may have; larger sets are found by their parts.
LARGEST_SET = 4


def movie_features(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """``tconst``, ``feature`` and ``weight`` (squared) of every genre and person of a movie."""
    movies = titles.where("title_type = 'movie'").select("tconst", "genres")
    total = F.broadcast(movies.agg(F.count_distinct("tconst").alias("total")))
    genres = movies.select("tconst", F.explode(F.transform("genres", lambda g: F.concat(F.lit("genre "), g))).alias("feature"))
    people = credits.join(movies.select("tconst"), "tconst", "left_semi").select("tconst", F.col("nconst").alias("feature"))
    features = cut_lineage(genres.unionByName(people).where("feature is not null").distinct(), "features")
    counts = features.groupBy("feature").agg(F.count("*").alias("movies")).join(total)
    weight = F.pow(F.log(F.col("total") / F.col("movies")), F.lit(2))
    return features.join(counts.select("feature", "movies", weight.alias("weight")), "feature")


def _sets(features: Column) -> Column:
    """``key``, ``size`` and ``weight`` of all subsets of an array, of at most LARGEST_SET elements each."""

    def wider(found: Column, x: Column) -> Column:
        more = F.transform(
            F.filter(found, lambda s: s["size"] < LARGEST_SET),
            lambda s: _set(F.xxhash64(s["key"], x["feature"]), s["size"] + 1, s["weight"] + x["weight"]),
        )
        return F.concat(found, more)

    return F.aggregate(features, F.array(_set(F.lit(0).cast("long"), F.lit(0), F.lit(0.0))), wider)


def _set(key: Column, size: Column, weight: Column) -> Column:
    return F.struct(key.alias("key"), size.alias("size"), weight.alias("weight"))


def similar_movies(titles: DataFrame, credits: DataFrame, *, k: int = 10, frequent: int = FREQUENT) -> DataFrame:
    """The ``k`` most similar other movies of every movie, with their similarity.

    Lists hold only movies that share something of weight.  Similarities are
    exact, and so are the lists, unless two movies share more than LARGEST_SET
    frequent features and no rare one.
    """
    features = cut_lineage(movie_features(titles, credits), "weighted-features")
    common = F.col("movies") > frequent
    movies = features.groupBy("tconst").agg(
        F.sqrt(F.sum("weight")).alias("norm"),
        F.sort_array(F.collect_list(F.when(common, F.struct("feature", "weight")))).alias("common"),
    )
    movies = cut_lineage(movies.where("norm > 0"), "movies")

    # movies that share a rare feature
    rare = features.where(~common).select("feature", "weight", "tconst").join(movies, "tconst")
    met = rare.alias("a").join(rare.alias("b"), "feature").where("a.tconst != b.tconst")
    pairs = met.select(
        "a.tconst",
        F.col("b.tconst").alias("similar_tconst"),
        F.col("a.weight").alias("rare"),
        _both("a.common", "b.common").alias("both"),
        (F.col("a.norm") * F.col("b.norm")).alias("norms"),
    )
    pairs = pairs.unionByName(_frequent_pairs(movies, k))

    # dealt by movie once, for both the sums and the ranking
    scored = pairs.repartition("tconst").groupBy("tconst", "similar_tconst").agg(
        ((F.sum("rare") + F.max("both")) / F.first("norms")).alias("similarity")
    )
    best = Window.partitionBy("tconst").orderBy(F.desc("similarity"), "similar_tconst")
    ranked = scored.where("similarity > 0").withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= k).drop("place")


def _both(a: str, b: str) -> Column:
    """What the frequent features in both arrays weigh."""
    return F.aggregate(F.array_intersect(a, b), F.lit(0.0), lambda total, x: total + x["weight"])


def _frequent_pairs(movies: DataFrame, k: int) -> DataFrame:
    """Pairs that may be among the ``k`` best by their frequent features alone.

    A set whose k + 1 lightest movies are known promises each of its movies k
    others of some similarity.  Sets and movies that cannot reach the best such
    promise are left out before any pair is made.
    """
    sets = movies.select("*", F.explode(_sets(F.col("common"))).alias("set")).where("set.size > 0")
    # movies that meet in one of the largest sets may share more than that
    more = (F.col("size") == LARGEST_SET) & (F.size("common") > LARGEST_SET)
    limit = F.when(more, _both("common", "common")).alias("limit")
    sets = sets.select("tconst", "norm", "common", "set.*").select("tconst", "norm", "key", "size", "weight", limit)
    lightest = Window.partitionBy("key").orderBy("norm", "tconst")
    # one more than asked for, as a movie may find itself
    light = sets.withColumn("place", F.row_number().over(lightest)).where(F.col("place") <= k + 1)
    light = light.groupBy("key").agg(
        F.first("size").alias("size"),
        F.first("weight").alias("weight"),
        F.sort_array(F.collect_list(F.struct("norm", "tconst", "limit"))).alias("light"),
    )
    light = cut_lineage(light.where("size(light) > 1 and weight > 0"), "lightest")

    reach = light.select(
        "key",
        "weight",
        F.col("light")[0]["norm"].alias("least"),
        F.array_max(F.transform("light", lambda x: F.coalesce(x["limit"], "weight") / x["norm"])).alias("most"),
        (F.col("weight") / F.get("light", F.lit(k))["norm"]).alias("promise"),
    )
    promised = F.coalesce(F.max("promise").over(Window.partitionBy("tconst")), F.lit(0.0))
    # a little less, as quotients are rounded
    useful = sets.select("tconst", "key", "limit").join(reach, "key").withColumn("promised", promised * (1 - 1e-9))
    useful = useful.where("if(limit is null, weight / least, least(limit / least, most)) >= promised").select("tconst", "key", "limit", "promised")
    useful = cut_lineage(useful.join(movies, "tconst"), "useful-sets")

    met = useful.join(light, "key").withColumn("other", F.explode("light"))
    met = met.withColumn("limit", F.expr("if(limit is null or other.limit is null, null, least(limit, other.limit))"))
    met = met.where("other.tconst != tconst and coalesce(limit, weight) / other.norm >= promised")
    columns = [
        "tconst",
        F.col("other.tconst").alias("similar_tconst"),
        F.lit(0.0).alias("rare"),
        F.col("weight").alias("both"),
        (F.col("norm") * F.col("other.norm")).alias("norms"),
    ]
    larger = met.where("limit is not null").select(*columns).drop("both").repartition("tconst").distinct()
    others = movies.select(F.col("tconst").alias("similar_tconst"), F.col("common").alias("others"))
    larger = larger.join(movies.select("tconst", "common"), "tconst").join(others, "similar_tconst")
    larger = larger.withColumn("both", _both("common", "others")).drop("common", "others")
    return met.where("limit is null").select(*columns).unionByName(larger)
