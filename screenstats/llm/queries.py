"""Each corpus operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstats.llm.bpe import decode_ids, encode_texts
from screenstats.llm.exact_duplicates import exact_duplicates
from screenstats.llm.hard_negatives import hard_negatives
from screenstats.llm.html_text import extract_texts, learn_weights
from screenstats.llm.language_id import identify_languages, train_language_models
from screenstats.llm.licenses import scan_licenses
from screenstats.llm.near_duplicates import near_duplicates
from screenstats.llm.packing import pack_documents
from screenstats.llm.quality import grade_texts, train_grades
from screenstats.llm.repeated_passages import cut_repeated_passages
from screenstats.llm.top_products import top_products
from screenstats.llm.vector_blocks import whole_cells
from screenstats.llm.warc import archive_round_trip
from screenstats.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for white space, and which one stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses to earlier documents, with a digest of the words it keeps."""
    cut = cut_repeated_passages(_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again, as digests."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    texts = decode_ids(encode_texts(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its payload's size and digest."""
    read = archive_round_trip(_table(spark, folder, "pages")).where("last")
    revisit = F.col("record_type") == "revisit"
    return read.select(
        "page_id",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest inner products of every twentieth embedding with all others, in units of 1/64."""
    component = F.col("embedding").cast("array<double>")
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cells = F.transform(component, lambda x: F.floor(64 * x))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", cells.alias("cells"))
    return top_products(vectors, F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; every fifth one by checksum is held out of training."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = train_language_models(documents.where(~held_out))
    found = identify_languages(documents, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: places of the base phrases and labels."""
    return scan_licenses(_table(spark, folder, "documents"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document: 0 for toxic, 1 for poor and 2 for good text."""
    documents = _table(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = train_grades(documents, _table(spark, folder, "labels").select("doc_id", grade.alias("grade")))
    return grade_texts(documents, model, least=2)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened coordinates on the four leading components, in units of 1/256."""
    cells = whole_cells(F.col("embedding"), 256).alias("cells")
    found = whiten(_table(spark, folder, "embeddings").select("vec_id", cells), count=4)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def hard_negative_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row has a wrong label, as noisy data does."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    cells = whole_cells(F.col("embedding"), 256).alias("cells")
    vectors = _table(spark, folder, "embeddings").select("vec_id", label, cells)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = _table(spark, folder, "pages")
    found = extract_texts(pages, learn_weights(pages), "page_id", "url")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
