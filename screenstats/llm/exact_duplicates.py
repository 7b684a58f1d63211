"""Exact duplicates by deterministic block naming, without relying on hashes.

Texts without white space are cut into blocks of a fixed number of bytes.
Sorting the blocks gives equal blocks one integer name; then adjacent names
are paired and each distinct pair gets a name of its own, and so on, until
every document is one name.  Two documents of as many blocks have the same
name exactly if their texts are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenstats.llm.batches import whole_texts
from screenstats.llm.hashing import WHITE_SPACE
from screenstats.session import IterationStore

#: Bytes per block.
BLOCK_BYTES = 4096
#: Rows whose blocks are numbered together.
ROWS = 2000


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows, and the distinct blocks within each batch of ROWS.

    A block's bytes are sent on once per batch; its later occurrences only
    repeat the number.  So a text copied a million times costs the sort one
    row per batch.
    """
    space = bytes(WHITE_SPACE)
    counter = TaskContext.get().partitionId() << 40
    for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
        numbers: dict[bytes, int] = {}
        rows, digests, refs, blocks, ends = [], [], [], [], [0]
        for text in batch.column(1):
            body = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(None, space)
            rows.append(counter)
            digests.append(hashlib.sha256(body).hexdigest())
            for at in range(0, max(len(body), 1), BLOCK_BYTES):
                block = body[at : at + BLOCK_BYTES]
                known = numbers.get(block)
                blocks.append(block if known is None else None)
                refs.append(numbers.setdefault(block, counter))
                counter += 1
            ends.append(len(refs))
        offsets = np.array(ends, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows, pa.int64()),
                batch.column(0),
                pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64()),
                pa.array(digests),
                pa.ListArray.from_arrays(offsets, pa.array(refs, pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(blocks, pa.binary())),
            ],
            ["row", "doc_id", "n_chars", "text_sha256", "refs", "blocks"],
        )


def _name_blocks(cut: DataFrame, store: IterationStore) -> DataFrame:
    """Every row's sequence of block names: ``row``, ``at``, ``name``."""
    blocks = cut.select(F.explode(F.arrays_zip("refs", "blocks")).alias("b")).select("b.refs", "b.blocks")
    name = F.min("refs").over(Window.partitionBy("blocks"))
    renamed = store.save(
        blocks.where("blocks is not null").select("refs", name.alias("name")).where("name < refs"), "renamed"
    )
    places = cut.select("row", F.posexplode("refs").alias("at", "refs"))
    return places.join(renamed, "refs", "left").select("row", "at", F.coalesce("name", "refs").alias("name"))


def _pair_up(names: DataFrame, store: IterationStore) -> DataFrame:
    """Name adjacent pairs: half as many names per row."""
    left, right = (F.max(F.when(F.col("at") % 2 == side, F.col("name"))) for side in (0, 1))
    pairs = names.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("at"))
    pairs = store.save(pairs.agg(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right")), "pairs")
    distinct = pairs.select("left", "right").distinct().sort("left", "right")
    named = store.save(distinct.withColumn("name", F.monotonically_increasing_id()), "named")
    return pairs.join(named, ["left", "right"]).select("row", "at", "name")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical but for ASCII white space.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Of each group the row with the most characters in its original
    text stays; of those, the smallest doc_id.  Returns one row per input row:
    ``doc_id``, ``keep_id`` (doc_id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).

    A null text counts as empty; all empty texts are one group.  Of rows that
    repeat a doc_id and text one stays.  A row without a doc_id stays only if
    no equally long row of its group has one.
    """
    store = IterationStore(docs.sparkSession, "exact-duplicates")
    cut = store.save(
        whole_texts(docs).mapInArrow(
            _cut,
            "row long, doc_id long, n_chars long, text_sha256 string, refs array<long>, blocks array<binary>",
        ),
        "cut",
    )
    size = F.size("refs").alias("n_blocks")
    names = _name_blocks(cut, store).join(cut.select("row", size), "row")
    names = store.save(names, "names")
    identity = [names.where("n_blocks = 1").select("row", "n_blocks", "name")]
    names = names.where("n_blocks > 1")
    longest = names.agg(F.max("n_blocks")).first()[0] or 1
    sizes = cut.select("row", size)
    level = names.select("row", "at", "name")
    while longest > 1:
        level = _pair_up(level, store)
        longest = (longest + 1) // 2
    identity.append(level.join(sizes, "row").select("row", "n_blocks", "name"))
    rows = cut.select("row", "doc_id", "n_chars", "text_sha256")
    rows = store.save(rows.join(identity[0].unionByName(identity[1]), "row"), "identity")
    order = F.struct("n_chars", -F.col("doc_id"), -F.col("row"))
    groups = rows.groupBy("n_blocks", "name").agg(F.max(order).alias("best"), F.count("*").alias("group_size"))
    groups = store.save(
        groups.where("group_size > 1").select(
            "n_blocks", "name", "group_size", (-F.col("best.col2")).alias("keep_id"), (-F.col("best.col3")).alias("keep_row")
        ),
        "groups",
    )
    store.keep("identity", "groups")
    alone = F.col("group_size").isNull()
    return rows.join(groups, ["n_blocks", "name"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("keep_row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
