"""The pipeline's stages over small made-up documents."""

import corpus_pipeline
from pyspark.sql import functions as F

from screenstats.llm import language_id
from tests.llm.rows import corpus, documents, words


def test_stages_keep_clean_documents_and_drop_copies(spark):
    docs = documents(spark, corpus()).withColumns({"lang": F.lit("xx"), "n_chars": F.char_length("text").cast("long")})
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everyone = {i for i, _ in corpus()}
    assert everyone - kept[0] == {901, 902, 903, 906}
    assert {7, 13, 905} <= kept[0] - kept[1]
    assert 8 in kept[1] - kept[2]
    assert {i for i in range(60) if i % 6 in (0, 3, 4, 5)} <= kept[2] == kept[3]
    assert docs.where("n_chars <> char_length(text)").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept[3]


def test_every_row_is_judged_by_itself(spark):
    """Repeated and missing ids; all texts are made up."""
    text, near = words(1, 100), words(1, 100)
    near[50] = "changed"
    rows = [(7, " ".join(text))] * 20 + [(None, " ".join(text)), (None, "0123 $$$ !!"), (7, " ".join(near))]
    rows += [(None, " ".join(words(2, 100))), (3, " ".join(words(3, 100)))]
    docs = documents(spark, rows).withColumn("lang", F.lit("xx"))
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        counts.append(docs.count())
    assert counts == [24, 4, 3, 3]
    assert {r.doc_id for r in docs.collect()} == {7, None, 3}


def test_whole_run(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 0
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0


def test_languages_with_many_letter_runs_drop_the_same_documents(spark, monkeypatch):
    """Workers that hold few runs of letters judge the made-up texts as those that hold all."""
    docs = documents(spark, [*corpus(), (999, "日本語 の 文章")]).withColumn("lang", F.when(F.col("doc_id") < 30, "xx"))
    kept = []
    for entries in (1_000_000, 100):
        monkeypatch.setattr(language_id, "ENTRIES", entries)
        kept.append(sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()))
    assert kept[0] == kept[1] and 59 in kept[0] and 999 not in kept[0]
