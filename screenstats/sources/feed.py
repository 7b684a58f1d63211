"""The rating update feed: one row per delivered rating snapshot.

Columns: update_id, tconst, average_rating, num_votes, updated_at (event
time) and received_at (arrival time).  A delivery sent twice repeats its whole
row under the same update_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("updateId", T.LongType()),
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.FloatType()),
        T.StructField("numVotes", T.IntegerType()),
        T.StructField("updatedAt", T.TimestampType()),
        T.StructField("receivedAt", T.TimestampType()),
    ]
)
FEED_COLUMNS = ("update_id", "tconst", "average_rating", "num_votes", "updated_at", "received_at")


def to_feed_form(raw: DataFrame) -> DataFrame:
    """camelCase raw feed rows to the typed snake_case form."""
    return raw.select(
        *[F.col(f.name).cast(f.dataType).alias(name) for f, name in zip(FEED_SCHEMA.fields, FEED_COLUMNS)]
    )


def load_feed(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Read the feed from Parquet (camelCase columns) or from a tab-separated dump."""
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raw = spark.read.schema(FEED_SCHEMA).options(sep="\t", header=True, nullValue="\\N").csv(path)
    return to_feed_form(raw)


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))
