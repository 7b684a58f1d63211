"""How whole texts travel to Python workers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of one Arrow batch; a single longer row is a batch of its own.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Set the session's limit on an Arrow batch to BATCH_BYTES.

    By default ten thousand rows travel together, which for whole texts is tens
    of megabytes, several times over, on both sides of every running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def whole_texts(docs: DataFrame, *others: Column) -> DataFrame:
    """``doc_id`` as long and ``text`` as string, then ``others``, to be sent in bounded batches."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *others)
