"""The queries over whole tables, compared with plain single-machine versions of what they return."""

import base64
import hashlib
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from screenstats.llm import queries

SPACE = " \t\n\v\f\r"
WORD = re.compile(rf"[^{SPACE}]+")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def answers(table, *columns):
    return sorted(tuple(r) for r in table.select(*columns).collect())


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_near_duplicate_documents(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[at : at + 3]) for at in range(max(len(words) - 2, 1))} if words else set()
    holders = defaultdict(list)
    for i in sorted(sets):
        for shingle in sets[i]:
            holders[shingle].append(i)
    group = {i: i for i in sets}

    def leader(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, shingles in sets.items():
        for j in {j for s in shingles for j in holders[s] if j < i}:
            if 100 * len(shingles & sets[j]) >= 85 * len(shingles | sets[j]):
                a, b = sorted((leader(i), leader(j)))
                group[b] = a
    expected = sorted((i, len(s), leader(i), leader(i) == i) for i, s in sets.items())
    found = queries.near_duplicate_documents(spark, folder)
    assert answers(found, "doc_id", "n_shingles", "component_id", "kept") == expected


def test_exact_duplicate_documents(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join(WORD.findall(text))].append((-len(text), i))
    expected = [
        (i, min(rows)[1], len(rows), min(rows)[1] == i, digest(text)) for text, rows in groups.items() for _, i in rows
    ]
    found = queries.exact_duplicate_documents(spark, folder)
    assert answers(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected)


def test_repeated_passage_removal(spark, folder, texts):
    first, words = {}, {i: WORD.findall(text) for i, text in texts.items()}
    windows = {i: [tuple(w[at : at + 50]) for at in range(len(w) - 49)] for i, w in words.items()}
    for i in sorted(windows):
        for window in windows[i]:
            first.setdefault(window, i)
    expected = []
    for i, held in words.items():
        gone = {at + n for at, window in enumerate(windows[i]) if first[window] < i for n in range(50)}
        kept = " ".join(w for at, w in enumerate(held) if at not in gone)
        expected.append((i, len(held), len(gone), digest(kept)))
    found = queries.repeated_passage_removal(spark, folder)
    assert answers(found, "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected)


def test_byte_bpe_round_trip(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = []
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), digest(",".join(map(str, ids))), digest(decoded)))
    found = queries.byte_bpe_round_trip(spark, folder)
    assert answers(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected)


def test_nearest_embeddings(spark, folder):
    rows = pq.read_table(f"{folder}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    usable = [r for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    cells = {r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in usable}
    expected = []
    for query in (i for i in cells if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(cells[query], other, strict=True)), i) for i, other in cells.items() if i != query]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:20], 1)]
    found = queries.nearest_embeddings(spark, folder)
    assert answers(found, "query_id", "rank", "vec_id", "score") == sorted(expected)


def test_archived_pages(spark, folder):
    rows = pq.read_table(f"{folder}/pages.parquet", columns=["page_id", "html"]).to_pylist()
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in rows}
    latest = {payload: i for i, payload in sorted(payloads.items())}
    expected = {}
    for i, payload in payloads.items():
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response = latest[payload] == i
        expected[i] = (len(payload), sha1, "response" if response else "revisit", None if response else latest[payload])
    found = queries.archived_pages(spark, folder).collect()
    assert len(found) == len(expected)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected


def test_license_notices_of_documents(spark, folder, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    expected = []
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [
            (at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
        ]
        expected.append((i, len(words), len(places), ",".join(sorted({label for _, label in places}))))
    found = queries.license_notices(spark, folder)
    assert answers(found, "doc_id", "n_words", "n_base", "base_labels") == sorted(expected)


def test_document_languages_are_known_or_undetermined(spark, folder, texts):
    known = set(pq.read_table(f"{folder}/documents.parquet", columns=["lang"])["lang"].to_pylist()) - {None}
    found = queries.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for row in found:
        assert 0 <= row.score <= 1
        assert row.lang_pred in known if re.search(r"[^\W\d_]", texts[row.doc_id]) else row.lang_pred == "und"
