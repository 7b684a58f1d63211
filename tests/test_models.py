"""Learned fills meet their quality bars on rows held out by tconst."""

import pytest
from pyspark.sql import functions as F

from screenstats import jobs
from screenstats.plans import models as ml


def held_out(df):
    # a fixed fifth of rows chosen by a hash of the title id
    return F.pmod(F.xxhash64("tconst"), F.lit(5)) == 0


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_rating_regression_beats_the_mean(spark, folder):
    c = jobs.catalog(spark, folder)
    rows = ml.rating_training_rows(c.titles, c.ratings)
    train, test = rows.filter(~held_out(rows)), rows.filter(held_out(rows))
    model = ml.fit_rating_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = ml.predict_ratings(model, test).join(test.select("tconst", "label"), "tconst")
    rmse_model, rmse_mean = scored.agg(
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("label")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)),
    ).first()
    assert rmse_model < rmse_mean


def test_rating_regression_output(spark, folder):
    out = jobs.rating_regression(spark, folder)
    c = jobs.catalog(spark, folder)
    unrated = c.titles.join(c.ratings, "tconst", "left_anti").count()
    assert out.count() == unrated
    assert out.filter((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 10)).count() == 0


def test_adult_flag_balanced_accuracy(spark, folder):
    raw = jobs.dump_tables(spark, folder)["title_basics"]
    rows = ml.adult_training_rows(raw)
    train, test = rows.filter(~held_out(rows)), rows.filter(held_out(rows))
    model = ml.fit_adult_model(train)
    scored = ml.predict_adult(model, test).join(test.select("tconst", "label"), "tconst")
    recall = scored.groupBy("label").agg(F.avg((F.col("is_adult_predicted").cast("double") == F.col("label")).cast("double")).alias("r"))
    balanced = recall.agg(F.avg("r")).first()[0]
    assert balanced >= 0.75


def test_adult_flag_output(spark, folder):
    out = jobs.adult_flag_imputation(spark, folder)
    raw = jobs.dump_tables(spark, folder)["title_basics"]
    assert out.count() == raw.filter(F.col("isAdult").isNull()).count()
    assert dict(out.dtypes)["is_adult_predicted"] == "boolean"


def micro_f1(predicted, truth):
    tp = predicted.join(truth, ["tconst", "genre"]).count()
    if tp == 0:
        return 0.0
    precision, recall = tp / predicted.count(), tp / truth.count()
    return 2 * precision * recall / (precision + recall)


def test_genre_classifier_beats_majority_genre(spark, folder):
    from screenstats.plans import genres as gn

    c = jobs.catalog(spark, folder)
    tokens = gn.title_tokens(c.titles, c.credits, c.aliases)
    labels = gn.title_labels(c.titles)
    train = labels.filter(~held_out(labels))
    test_ids = labels.filter(held_out(labels)).select("tconst").distinct()
    truth = labels.join(test_ids, "tconst", "left_semi")
    lifts, weights, prior = gn.fit(tokens.join(train.select("tconst").distinct(), "tconst", "left_semi"), train)
    predicted = gn.predict(tokens.join(test_ids, "tconst", "left_semi"), lifts, weights, prior).select(
        "tconst", F.explode("predicted_genres").alias("genre")
    )
    majority = prior.orderBy(F.desc("prior"), F.asc("genre")).first()["genre"]
    baseline = test_ids.select("tconst", F.lit(majority).alias("genre"))
    assert micro_f1(predicted, truth) > micro_f1(baseline, truth)


def test_genre_classifier_covers_untagged_titles(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = jobs.genre_classifier(spark, folder)
    untagged = jobs.catalog(spark, folder).titles.filter(F.col("genres").isNull())
    assert sorted(r[0] for r in out.select("tconst").collect()) == sorted(r[0] for r in untagged.select("tconst").collect())
    assert out.filter(F.size("predicted_genres") < 1).count() == 0


def test_genres_do_not_depend_on_how_tokens_travel(spark, data_dir, monkeypatch):
    from screenstats.plans import genres as gn

    folder = f"{data_dir}/sf0.001"
    found = jobs.genre_classifier(spark, folder).collect()
    monkeypatch.setattr(gn, "COMMON", 5)
    assert sorted(jobs.genre_classifier(spark, folder).collect()) == sorted(found)
