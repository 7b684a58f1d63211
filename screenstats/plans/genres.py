"""Genre labels for untagged titles, learned from tagged ones.

Every title is described by tokens: its type, decade and runtime band, the
people credited on it, and the words of its primary, original and alias
titles.  From tagged titles the model learns, per token, how its titles'
genres are distributed (smoothed toward the overall genre shares).  A
title's genre scores are the mean of its tokens' distributions; the best
genre is always predicted, and further genres (up to ``max_genres``) when
they score at least ``keep_ratio`` of the best.

Training and scoring are joins and aggregations keyed by title or by token.
The tokens of a title stay together, with its genres.  The most frequent tokens
have a share in every genre; these few are sent to all tasks, so that a title's
scores are summed where its tokens are.  Only rarer tokens travel to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenstats.session import cut_lineage

SMOOTHING = 2.0
#: Tokens, the most frequent ones, whose genres are sent to all tasks.
COMMON = 10_000
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def title_tokens(titles: DataFrame, credits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (tconst, token) pairs describing each title."""
    attrs = titles.select(
        "tconst",
        F.array(
            F.concat(F.lit("type="), F.coalesce("title_type", F.lit("?"))),
            F.concat(F.lit("decade="), F.coalesce((F.floor(F.col("start_year") / 10) * 10).cast("string"), F.lit("?"))),
            F.concat(
                F.lit("runtime="),
                F.coalesce(F.least(F.floor(F.col("runtime_minutes") / 15), F.lit(16)).cast("string"), F.lit("?")),
            ),
        ).alias("tokens"),
    ).select("tconst", F.explode("tokens").alias("token"))
    cast = credits.select("tconst", F.concat(F.lit("person="), F.col("nconst")).alias("token"))
    own_words = titles.select(
        "tconst", F.explode(F.array("primary_title", "original_title")).alias("text")
    )
    alias_words = aliases.select(F.col("title_id").alias("tconst"), F.col("title").alias("text"))
    words = own_words.unionByName(alias_words).select(
        "tconst", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)).alias("w")
    ).select("tconst", F.concat(F.lit("word="), F.col("w")).alias("token"))
    return attrs.unionByName(cast).unionByName(words).repartition("tconst").distinct()


def title_labels(titles: DataFrame) -> DataFrame:
    """Distinct (tconst, genre) of tagged titles."""
    return titles.select("tconst", F.explode(F.array_distinct("genres")).alias("genre")).filter(
        F.col("genre") != ""
    ).distinct()


def fit(tokens: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Learn from tagged titles.

    Returns (token, genre, lift) -- how far a token's smoothed share of a
    genre exceeds what smoothing alone gives it -- (token, a) with ``a`` the
    weight smoothing keeps on the prior for that token, and (genre, prior)."""
    return learn(tokens.join(labels.groupBy("tconst").agg(F.collect_set("genre").alias("genres")), "tconst"), labels)


def learn(token_titles: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What :func:`fit` returns, from tokens that have the ``genres`` of their tagged title beside them."""
    n_tagged = max(labels.select("tconst").distinct().count(), 1)
    prior = labels.groupBy("genre").agg((F.count(F.lit(1)) / F.lit(float(n_tagged))).alias("prior"))
    totals = token_titles.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    weights = totals.select("token", (F.lit(SMOOTHING) / (F.col("n") + SMOOTHING)).alias("a"))
    genres = token_titles.select("token", F.explode("genres").alias("genre"))
    counts = genres.groupBy("token", "genre").agg(F.count(F.lit(1)).alias("c"))
    lifts = counts.join(totals, "token").select("token", "genre", (F.col("c") / (F.col("n") + SMOOTHING)).alias("lift"))
    return lifts, weights, prior


def predict(
    tokens: DataFrame,
    lifts: DataFrame,
    weights: DataFrame,
    prior: DataFrame,
    *,
    max_genres: int = 3,
    keep_ratio: float = 0.6,
) -> DataFrame:
    """(tconst, predicted_genres) for the titles in ``tokens``.

    A token's smoothed share of genre g is ``lift + a * prior(g)`` when seen
    in training and ``prior(g)`` otherwise, so a title's mean share is
    ``(sum of lifts + prior(g) * (A + unseen)) / k`` with ``A`` the sum of
    ``a`` over its seen tokens and ``k`` its token count."""
    per_title = (
        tokens.join(weights, "token", "left")
        .groupBy("tconst")
        .agg(
            F.count(F.lit(1)).alias("k"),
            F.coalesce(F.sum("a"), F.lit(0.0)).alias("a_sum"),
            F.count("a").alias("seen"),
        )
    )
    common = F.broadcast(cut_lineage(weights.orderBy("a", "token").limit(COMMON).select("token"), "common-tokens"))
    lifts = cut_lineage(lifts, "token-genres")
    often = tokens.join(F.broadcast(lifts.join(common, "token", "left_semi")), "token")
    seldom = tokens.join(common, "token", "left_anti").join(lifts.join(common, "token", "left_anti"), "token")
    lifted = often.select("tconst", "genre", "lift").unionByName(seldom.select("tconst", "genre", "lift"))
    lifted = lifted.groupBy("tconst", "genre").agg(F.sum("lift").alias("lift"))
    base = F.col("a_sum") + F.col("k") - F.col("seen")
    scored = (
        lifted.join(per_title, "tconst")
        .join(prior, "genre")
        .select("tconst", "genre", ((F.col("lift") + F.col("prior") * base) / F.col("k")).alias("score"))
    )
    best = Window.partitionBy("tconst").orderBy(F.desc("score"), F.asc("genre"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= max_genres)
    top = ranked.withColumn("top", F.max("score").over(Window.partitionBy("tconst")))
    kept = top.filter((F.col("rank") == 1) | (F.col("score") >= keep_ratio * F.col("top")))
    predicted = kept.groupBy("tconst").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "genre"))), lambda x: x["genre"]).alias(
            "predicted_genres"
        )
    )
    # titles none of whose tokens was seen with any genre get the most common genre
    fallback = prior.orderBy(F.desc("prior"), F.asc("genre")).limit(1).select("genre").first()
    default = F.array(F.lit(fallback[0] if fallback else None))
    return (
        tokens.select("tconst")
        .distinct()
        .join(predicted, "tconst", "left")
        .select("tconst", F.coalesce("predicted_genres", default).alias("predicted_genres"))
    )


def genre_classifier(titles: DataFrame, credits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Predicted genres for every title without genres."""
    genres = F.filter(F.array_distinct(F.flatten(F.collect_list("genres"))), lambda genre: genre != "")
    by_title = titles.groupBy("tconst").agg(genres.alias("genres"), F.bool_or(F.col("genres").isNull()).alias("untagged"))
    tokens = title_tokens(titles, credits, aliases).join(by_title, "tconst")
    tokens = cut_lineage(tokens.where("untagged or size(genres) > 0"), "title-tokens")  # read by every step below
    lifts, weights, prior = learn(tokens.where("size(genres) > 0"), title_labels(titles))
    return predict(tokens.where("untagged").select("tconst", "token"), lifts, weights, prior)
