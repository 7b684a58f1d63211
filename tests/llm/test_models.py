"""Trained operators by their accuracy on held-out documents."""

import random

from pyspark.sql import functions as F

from screenstats.llm.language_id import identify_languages, train_language_models
from screenstats.llm.quality import grade_texts, train_grades
from tests.llm.rows import ODD, documents, words


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = train_language_models(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), models).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.rejected for r in found) <= 0.005 * len(found)
    odd = {r.doc_id: r for r in identify_languages(documents(spark, ODD), models).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {901, 902, 903, 906}
    assert all(r.rejected and r.score == 0 for r in odd.values() if r.lang_pred == "und")
    nonsense = documents(spark, [(1, "xqzj wvkx qqqq zxzx jjkq " * 40)])
    assert identify_languages(nonsense, models).first().rejected


def test_long_texts_of_any_subject_fit_their_language(spark):
    """Made-up texts: a third of each one's words belong to its subject alone."""
    chance, common = random.Random(3), words(0, 2000)

    def text(subject: int, count: int) -> str:
        own = ["".join(chance.choices("abcdefgh", range(1, 9), k=7)) for _ in range(60)]
        share = chance.uniform(0.05, 0.5)
        return " ".join(chance.choice(own if chance.random() < share else common) for _ in range(count))

    known = documents(spark, [(i, text(i, 600)) for i in range(200)]).withColumn("lang", F.lit("xx"))
    models = train_language_models(known)
    long = documents(spark, [(i, text(i, 15_000)) for i in range(40)])
    assert not any(r.rejected for r in identify_languages(long, models).collect())
    nonsense = documents(spark, [(1, "xqzj wvkx qqqq zxzx jjkq " * 40)])
    assert identify_languages(nonsense, models).first().rejected


def test_nothing_to_learn_from(spark):
    models = train_language_models(documents(spark, []).withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in identify_languages(documents(spark, ODD), models).collect()} == {"und"}
    ratings = spark.createDataFrame([(1, None)], "doc_id long, grade int")
    found = grade_texts(documents(spark, ODD), train_grades(documents(spark, ODD), ratings), least=1).collect()
    assert len(found) == len(ODD) and not any(r.kept for r in found)


def test_grades_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", grade.alias("grade"))
    held_out = F.col("doc_id") % 4 == 0
    model = train_grades(docs, labels.where(~held_out))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    found = grade_texts(docs, model, least=2).join(labels.where(held_out), "doc_id").collect()
    kept = {g: [r.kept for r in found if r.grade == g] for g in range(3)}
    assert sum(kept[2]) >= 0.97 * len(kept[2])
    assert sum(kept[0]) <= 0.3 * len(kept[0])
    assert sum(kept[1]) <= 0.3 * len(kept[1])
    assert all(0 <= r.expected_grade <= 2 for r in found)
    assert grade_texts(documents(spark, []), model, least=2).count() == 0
