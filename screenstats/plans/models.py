"""Learned fills for missing values: ratings of unrated titles and missing
adult flags.

Both use ``pyspark.ml`` pipelines, so feature building, training and scoring
are distributed Spark jobs.  Features come only from title attributes:
type (one-hot), genres (multi-hot), years and runtime (with missing-value
indicators) and optionally hashed words of the title texts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ("start_year", "end_year", "runtime_minutes")
TEXT_FEATURES = 1 << 12


def _prepared(titles: DataFrame, numeric: tuple[str, ...], with_text: bool) -> DataFrame:
    cols = [
        "tconst",
        F.coalesce(F.col("title_type"), F.lit("(none)")).alias("type_key"),
        F.coalesce(F.array_distinct("genres"), F.array().cast("array<string>")).alias("genre_list"),
    ]
    for c in numeric:
        cols.append(F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"{c}_value"))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    if with_text:
        text = F.concat_ws(" ", F.lower("primary_title"), F.lower("original_title"))
        cols.append(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0).alias("words"))
    return titles.select(*cols, *[c for c in titles.columns if c in ("label", "weight")])


def _feature_stages(numeric: tuple[str, ...], with_text: bool) -> list:
    stages = [
        StringIndexer(inputCol="type_key", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_index", outputCol="type_vec", handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True),
    ]
    inputs = ["type_vec", "genre_vec"]
    for c in numeric:
        inputs += [f"{c}_value", f"{c}_missing"]
    if with_text:
        stages.append(HashingTF(inputCol="words", outputCol="word_vec", numFeatures=TEXT_FEATURES, binary=True))
        inputs.append("word_vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def rating_training_rows(titles: DataFrame, ratings: DataFrame, *, min_votes: int = 10) -> DataFrame:
    """Titles with a known rating from at least ``min_votes`` votes, labelled."""
    rated = ratings.filter(F.col("average_rating").isNotNull() & (F.col("num_votes") >= min_votes))
    return titles.join(rated.select("tconst", F.col("average_rating").cast("double").alias("label")), "tconst")


def fit_rating_model(training: DataFrame, *, seed: int = 7) -> PipelineModel:
    numeric = NUMERIC + ("adult",)
    rows = _prepared(training.withColumn("adult", F.col("is_adult").cast("int")), numeric, False)
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=seed)
    return Pipeline(stages=_feature_stages(numeric, False) + [gbt]).fit(rows)


def predict_ratings(model: PipelineModel, titles: DataFrame) -> DataFrame:
    numeric = NUMERIC + ("adult",)
    rows = _prepared(titles.withColumn("adult", F.col("is_adult").cast("int")), numeric, False)
    scored = model.transform(rows)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0))
    return scored.select("tconst", clipped.alias("predicted_rating"))


def rating_regression(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predicted ratings (within 1-10) for every title without a ratings row."""
    model = fit_rating_model(rating_training_rows(titles, ratings))
    unrated = titles.join(ratings.select("tconst"), "tconst", "left_anti")
    return predict_ratings(model, unrated)


ADULT_NUMERIC = ("start_year", "runtime_minutes")
# Hashed title words are supported but off by default: on catalogs whose
# titles carry no adult vocabulary they only add noise to the genre signal.
ADULT_USES_TEXT = False


def adult_training_rows(raw_titles: DataFrame) -> DataFrame:
    """Titles whose raw flag is 0 or 1, labelled, with class weights that
    balance the rare adult class."""
    known = raw_titles.filter(F.col("isAdult").isin(0, 1))
    share = known.select(F.avg(F.col("isAdult").cast("double"))).scalar()
    weight = F.when(F.col("isAdult") == 1, F.lit(0.5) / share).otherwise(F.lit(0.5) / (F.lit(1.0) - share))
    return known.select("*", F.col("isAdult").cast("double").alias("label"), weight.alias("weight"))


def _loaded(raw_titles: DataFrame) -> DataFrame:
    return raw_titles.select(
        *[c for c in raw_titles.columns if c in ("label", "weight")],
        "tconst",
        F.col("titleType").alias("title_type"),
        F.col("primaryTitle").alias("primary_title"),
        F.col("originalTitle").alias("original_title"),
        F.col("startYear").alias("start_year"),
        F.col("runtimeMinutes").alias("runtime_minutes"),
        F.split("genres", ",", -1).alias("genres"),
    )


def fit_adult_model(training: DataFrame) -> PipelineModel:
    rows = _prepared(_loaded(training), ADULT_NUMERIC, ADULT_USES_TEXT)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01)
    return Pipeline(stages=_feature_stages(ADULT_NUMERIC, ADULT_USES_TEXT) + [lr]).fit(rows)


def predict_adult(model: PipelineModel, raw_titles: DataFrame) -> DataFrame:
    scored = model.transform(_prepared(_loaded(raw_titles), ADULT_NUMERIC, ADULT_USES_TEXT))
    return scored.select("tconst", (vector_to_array("probability")[1] >= 0.5).alias("is_adult_predicted"))


def adult_flag_imputation(raw_titles: DataFrame) -> DataFrame:
    """Predicted adult flag for every title whose raw flag is missing.

    Takes titles in dump form, because only the raw flag tells a missing
    value from the loaded form's decoded boolean."""
    model = fit_adult_model(adult_training_rows(raw_titles))
    return predict_adult(model, raw_titles.filter(F.col("isAdult").isNull()))
