"""From raw documents to packed training sequences.

Five stages, each working on all that the one before it kept: texts of no known
language go, then exact copies, near copies and passages that an earlier
document holds; what is left is packed into sequences of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstats.llm.exact_duplicates import exact_duplicates
from screenstats.llm.language_id import identify_languages, train_language_models
from screenstats.llm.near_duplicates import near_duplicates
from screenstats.llm.packing import pack_documents
from screenstats.llm.repeated_passages import cut_repeated_passages
from screenstats.session import cut_lineage, run_dir

#: Column that holds a row's original doc_id while rows are numbered.
GIVEN = "given_id"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a ``doc_id`` of its own for every row; the original one is in GIVEN.

    Where ids repeat or are missing, rows are numbered in the order of their
    ids, so that each is judged by itself.
    """
    given = docs.withColumn(GIVEN, F.col("doc_id"))
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return given
    # the second key spreads the rows of one id over the sort's partitions
    ordered = given.withColumn("doc_id", F.monotonically_increasing_id()).sort(F.col(GIVEN).asc_nulls_last(), "doc_id")
    return cut_lineage(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered")


def _original(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` as they were before numbering."""
    return [F.col(GIVEN if name == "doc_id" else name).alias(name) for name in docs.columns]


def _keep(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``decide`` keeps; it returns ``doc_id`` and ``kept`` for each."""
    rows = _numbered(docs)
    dropped = cut_lineage(decide(rows).where("not kept").select("doc_id"), "dropped")
    return rows.join(dropped, "doc_id", "left_anti").select(_original(docs))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fit none of the corpus's languages, or have no letters."""
    models = train_language_models(docs)
    return _keep(docs, lambda rows: identify_languages(rows, models).withColumn("kept", ~F.col("rejected")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space at most."""
    return _keep(docs, exact_duplicates)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _keep(docs, near_duplicates)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of fifty words or more that an earlier document also holds."""
    cut = cut_repeated_passages(_numbered(docs), carry=F.struct(*_original(docs)))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*(changed.get(name, F.col("carried")[name]).alias(name) for name in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is a table that the next reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
