"""Byte-level BPE encoding in linear time by backtracking, and decoding by an offset table.

Classic BPE repeats the best merge until none is left.  The same tokens come
from a left-to-right search: take the longest vocabulary entry at each place
(an Aho-Corasick automaton finds them all in one pass), accept it if it is
compatible with the token before it, else try the next shorter entry or step
back.  Two tokens are compatible if merging their joined bytes gives just
these two tokens, and a text's encoding is the one split of it in which all
neighbours are compatible.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from screenstats.llm.batches import bound_batches, whole_texts

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Encoded pieces that a worker remembers, and letters of the longest one among them.
REMEMBERED = 400_000
LONGEST = 32


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder(dict):
    """Encodes pieces of text; as a dict, it maps each piece to its ids as 32-bit integers in bytes.

    Tokens are numbered by rank: the 256 bytes, then the merges in their order.
    """

    def __init__(self, definition: str):
        super().__init__()
        tokenizer = json.loads(definition)
        vocabulary, letters = tokenizer["model"]["vocab"], byte_letters()

        def spell(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        merges = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
        singles = [t for t in vocabulary if len(t) == 1]
        tokens = singles + [a + b for a, b in merges]
        rank = {t: i for i, t in enumerate(tokens)}
        self.singles = len(singles)
        self.ids = np.array([vocabulary[t] for t in tokens], dtype=np.int32)
        self.parts = [(i, i) for i in range(self.singles)] + [(rank[a], rank[b]) for a, b in merges]
        self.merged = {pair: i for i, pair in enumerate(self.parts) if i >= self.singles}
        self.lengths = [len(t) for t in tokens]
        self.shorter = [next((rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank), None) for t in tokens]
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.automaton.add_word(spell(token).decode("latin-1"), i)
        self.automaton.make_automaton()
        self.added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        # decoding: all tokens' bytes end to end, and where each id's begin
        spelled = {vocabulary[t]: spell(t) for t in vocabulary} | {i: t.encode() for t, i in self.added.items()}
        ordered = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.letters = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in ordered])))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives back these two.

        Undo merges from the latest on.  The tokens do not stay apart if at
        some point the parts at their border could have merged earlier than
        the merge that was undone; of equal merges the leftmost comes first.
        """
        limit = len(self.parts)
        while self.merged.get((left, right), limit) >= limit:
            if left < self.singles and right < self.singles:
                return True
            if left > right:
                limit, left = left, self.parts[left][1]
            else:
                limit, right = right + 1, self.parts[right][0]
        return False

    def _encode(self, piece: str) -> list[int]:
        """Ranks of a piece's tokens; the piece is given as one letter per byte."""
        longest: list[int | None] = [None] * (len(piece) + 1)
        lengths = self.lengths
        for end, token in self.automaton.iter(piece):
            start = end + 1 - lengths[token]
            longest[start] = token  # matches of one start come in order of length
        dead = bytearray(len(piece) + 1)
        found: list[int] = []
        at, token = 0, longest[0]
        compatible = self.compatible
        while token is not None:
            end = at + lengths[token]
            fits = not dead[end]
            if fits and found:
                pair = (found[-1], token)
                if pair not in compatible:
                    if len(compatible) >= REMEMBERED:
                        compatible.clear()
                    compatible[pair] = self._stay_apart(*pair)
                fits = compatible[pair]
            if fits:
                found.append(token)
                at, token = end, longest[end]
                continue
            token = self.shorter[token]
            while token is None:  # nothing fits here: give up the token before
                dead[at] = True
                token = found.pop()
                at -= lengths[token]
                token = self.shorter[token]
        return found

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.ids[self._encode(piece.encode().decode("latin-1"))].tobytes()
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the texts of added tokens become those tokens."""
        if self.split_added is None or not self.split_added.search(text):
            return np.frombuffer(b"".join(map(self.__getitem__, PIECES.findall(text))), dtype=np.int32)
        parts = []
        for part in self.split_added.split(text):
            if part in self.added:
                parts.append(np.array([self.added[part]], dtype=np.int32).tobytes())
            else:
                parts += map(self.__getitem__, PIECES.findall(part))
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.letters[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (an empty list for null and empty texts).

    ``tokenizer`` is the path of a byte-level BPE definition in the JSON form
    of the tokenizers library.  The driver reads it and sends its few
    megabytes to the workers.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored, and every row is encoded on its own.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])

    return whole_texts(docs).mapInArrow(
        run, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that its ids spell; null ids give a null text."""
    bound_batches(encoded.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [encoder.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
