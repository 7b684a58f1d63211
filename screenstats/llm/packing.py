"""Packing tokenised documents into training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows.  The pieces
left over are taken from the longest to the shortest, and each goes to the open
sequence with the least room that still holds it, found by a segment tree over
the remaining capacities.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.llm.batches import whole_texts
from screenstats.llm.bpe import byte_letters
from screenstats.session import IterationStore

#: Pieces that one task packs together; more pieces make more such groups.
GROUP = 20_000

#: Bytes of encoded words that a worker remembers, and of the longest word among them.
REMEMBERED = 96 << 20
LONGEST = 128
#: What Python needs for an entry besides the word and its ids, each with its header.
ENTRY = 200

#: A full stop or comma that ends a word; signs are merged with each other and with accents, but never with letters or digits.
_ENDS_WORD = re.compile(r"([.,])(?<=[a-z0-9ß-öø-ÿ].)(?= |$)")

#: Words of plain letters, which need no normalising or splitting.
_LETTERS = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")


class WordEncoder(dict):
    """Token ids of texts under a tokenizer that lower-cases and drops white space.

    White space separates tokens in such a tokenizer, so each distinct word is
    encoded once and remembered: the dict maps words to ids as 32-bit integers
    in bytes.  Memory is bounded by bytes: when half of it is used, words that
    were not seen since the last time are forgotten.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letter = {byte: letter for letter, byte in byte_letters().items()}
        self.spelled = {at: "".join(letter[b] for b in chr(at).encode()) for at in range(0xDF, 0x100)}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encoded(word)
        size = len(word) + len(ids)
        if size <= LONGEST:
            self.size += size + ENTRY
            if self.size > REMEMBERED // 2:
                self.older, self.size = dict(self), 0
                self.clear()
            self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        if _LETTERS.fullmatch(word):
            ids = [token.id for token in self.tokenizer.model.tokenize(word.lower().translate(self.spelled))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if "<|" not in text:  # added tokens keep their case
            text = text.encode().lower().decode()  # ASCII letters only
        words = _ENDS_WORD.sub(r" \1", text.replace("\n", " ")).split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def _pieces(definition, end_id: int, length: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            docs, starts, lengths, totals, tokens = [], [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                # bytes, as Arrow never frees a memoryview that it took a value from
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    docs.append(doc)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    totals.append(total)
                    tokens.append(piece)
            pieces = range(number, number + len(docs))
            number += len(docs)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (pieces, docs, starts, lengths, totals)), pa.array(tokens, pa.binary())],
                ["piece", "doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return run


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree to find the tightest fit."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.open: dict[int, list[int]] = defaultdict(list)

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        node = capacity + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the capacity and number of the fullest sequence with room for ``need``."""
        filled, node = self.filled, need + self.leaves
        while not filled[node]:
            while node & 1:  # a right child: what lies further right begins above
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not filled[node]:
                node += 1
        capacity = node - self.leaves
        sequence = self.open[capacity].pop()
        if not self.open[capacity]:
            filled[node] = 0
            node //= 2
            while node and not filled[2 * node] and not filled[2 * node + 1]:
                filled[node] = 0
                node //= 2
        return capacity, sequence


def best_fit_decreasing(lengths: list[int], length: int) -> list[tuple[int, int]]:
    """Sequence and offset of each piece; the pieces come from the longest to the shortest."""
    room, places, sequences = OpenSequences(length), [], 0
    for need in lengths:
        found = room.take(need)
        if found is None:
            found = (length, sequences)
            sequences += 1
        capacity, sequence = found
        places.append((sequence, length - capacity))
        if capacity > need:
            room.add(capacity - need, sequence)
    return places


def _place(length: int):
    def run(pieces: pa.Table) -> pa.Table:
        order = [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("mark", "ascending")]
        pieces = pieces.sort_by(order)
        places = best_fit_decreasing(pieces.column("length").to_pylist(), length)
        sequences, offsets = np.array(places, dtype=np.int64).T
        group = pieces.column("group")[0].as_py()
        return pa.table({"piece": pieces.column("piece"), "sequence_id": sequences + (group << 32), "offset": offsets})

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens with little padding.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  ``tokenizer`` is the path of a lower-casing word BPE definition
    in the JSON form of the tokenizers library, which the driver reads and
    sends to the workers; ``end_id`` closes each document.  Returns one row per
    piece: ``doc_id``, ``start`` and ``length`` (its span of the document's
    tokens), ``doc_tokens``, ``ids`` (its token ids as little-endian 32-bit
    integers in bytes), ``sequence_id`` and ``offset`` (its place).  The pieces
    of a sequence, joined by offset, are its tokens.

    A null or empty text is one piece that holds only the end id.  Rows that
    repeat a doc_id, or have none, are packed like any other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    store = IterationStore(docs.sparkSession, "packing")
    columns = "piece long, doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = whole_texts(docs).mapInArrow(_pieces(definition, end_id, length), columns)
    pieces = store.save(pieces.withColumn("mark", F.xxhash64("doc_id", "start", "ids")), "pieces")
    groups = -(-pieces.count() // GROUP)
    # only lengths are packed; the ids stay behind and meet their places afterwards
    places = (
        pieces.select("piece", "doc_id", "start", "length", "mark", F.pmod("mark", F.lit(max(groups, 1))).alias("group"))
        .groupBy("group")
        .applyInArrow(_place(length), "piece long, sequence_id long, offset long")
    )
    return pieces.drop("mark").join(places.hint("shuffle_hash"), "piece").drop("piece")
