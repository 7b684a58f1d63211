"""Encoding, decoding and packing against the tokenizers library, over small made-up texts."""

import os
import random
import sys
import tracemalloc
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from screenstats.llm import packing
from screenstats.llm.bpe import BytePairEncoder, decode_ids, encode_texts
from screenstats.llm.packing import OpenSequences, best_fit_decreasing, pack_documents
from screenstats.llm.queries import packed_documents
from tests.llm.rows import corpus, documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_equals_the_library(spark):
    rows, library = corpus(), Tokenizer.from_file(BYTES)
    found = decode_ids(encode_texts(documents(spark, rows), BYTES), BYTES).collect()
    assert len(found) == len(rows)
    for row in found:
        text = dict(rows)[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.text == library.decode(row.ids, skip_special_tokens=False) == text


def test_random_letters_equal_the_library():
    chance, library = random.Random(5), Tokenizer.from_file(BYTES)
    with open(BYTES, encoding="utf-8") as file:
        encoder = BytePairEncoder(file.read())
    for _ in range(3000):
        text = "".join(chance.choices("aeinst'é -=_\n 0日", k=chance.randint(1, 40)))
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_remembered_words_are_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 1 << 20)
    chance, library = random.Random(6), Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    unspaced = ["".join(chance.choices("abcé日", k=2000)) for _ in range(100)]
    texts = unspaced + [" ".join("".join(chance.choices("abcdeé.,", k=6)) for _ in range(1000)) for _ in range(20)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    held = {**encoder, **encoder.older}
    assert 1000 < len(held) < 20_000
    assert sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in held.items()) < 1 << 20


def test_ids_of_packed_texts_are_freed(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    with open(WORDS, encoding="utf-8") as file:
        definition = SimpleNamespace(value=file.read())
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["a b c d " * 10_000])], ["doc_id", "text"])
    pieces = packing._pieces(definition, 2, 4096)(batch for _ in range(101))
    next(pieces)
    tracemalloc.start()
    try:
        before, _ = tracemalloc.get_traced_memory()
        for _ in pieces:
            pass
        after, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert after - before < 1 << 20  # each batch has 160 kB of ids


def test_letters_and_signs_of_packed_words_equal_the_library():
    """Made-up texts of signs, accents, contractions and added tokens in any order."""
    chance, library = random.Random(7), Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    parts = "ab Abc É e\u0301 Σ ΑΣ . , .. ., 's ' 1 ² İ ı ſ K ß 日本 ெ _ 🎉 \u0301 <|endoftext|> <| |> <|EndOfText|>".split(" ")
    for _ in range(5000):
        text = "".join(chance.choice([*parts, " ", "  ", "\n", "\t", "\u2028"]) for _ in range(chance.randint(1, 9)))
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length", [4096, 64])
def test_packing_places_every_token_once(spark, length):
    rows, library = corpus(), Tokenizer.from_file(WORDS)
    found = pack_documents(documents(spark, rows), WORDS, end_id=2, length=length).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, row.length, bytes(row.ids), row.doc_tokens))
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for start, size, tokens, total in sorted(pieces[i]):
            assert (start, tokens, total) == (at, ids[at : at + size].tobytes(), len(ids))
            at += size
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, size in sorted(placed):
            assert offset == at
            at += size
        assert at <= length


def test_checksums_are_those_of_the_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), WORDS, end_id=2).collect()
    found = packed_documents(spark, folder).collect()
    assert {(r.doc_id, r.start, r.ids_crc32) for r in found} == {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in packed}


def test_tightest_open_sequence_is_taken():
    room = OpenSequences(100)
    for capacity, sequence in ((10, 1), (40, 2), (41, 3), (100, 4)):
        room.add(capacity, sequence)
    assert [room.take(n) for n in (11, 11, 41, 1, 1)] == [(40, 2), (41, 3), (100, 4), (10, 1), None]
    assert best_fit_decreasing([6, 5, 4, 3, 2], 10) == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]


def test_empty_table(spark):
    empty = documents(spark, [])
    assert decode_ids(encode_texts(empty, BYTES), BYTES).count() == 0
    assert pack_documents(empty, WORDS, end_id=2).count() == 0
    assert pack_documents(documents(spark, [(None, "a"), (1, "a"), (1, "a")]), WORDS, end_id=2).count() == 3
