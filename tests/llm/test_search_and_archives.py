"""Top inner products, WARC archives and licence notices against brute force."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenstats.llm import top_products as search
from screenstats.llm import warc
from screenstats.llm.licenses import BASE, TEMPLATES, scan_licenses
from screenstats.llm.top_products import top_products
from screenstats.llm.warc import archive_round_trip
from tests.llm.rows import ODD, documents


@pytest.mark.parametrize("largest", [3, 10**6, 10**8])
def test_top_products_with_ties(spark, largest):
    chance = random.Random(largest)
    rows = [(i, [chance.randint(-largest, largest) for _ in range(5)]) for i in range(90)]
    odd = [(None, [1] * 5), (200, None), (201, [1, None, 1, 1, 1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, cells array<long>")
    expected = set()
    for query, cells in rows[::20]:
        scores = sorted((-int(np.dot(cells, other)), i) for i, other in rows if i != query)[:20]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in top_products(table, F.col("vec_id") % 20 == 0).collect()} == expected


def test_fewer_candidates_than_asked(spark):
    table = spark.createDataFrame([(0, [1]), (1, [-5]), (2, [2, 9])], "vec_id long, cells array<long>")
    assert [tuple(r) for r in top_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 2, 2), (0, 2, 1, -5)]
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_vectors_without_components_score_nothing(spark):
    table = spark.createDataFrame([(i, []) for i in range(4)], "vec_id long, cells array<long>").withColumn("rank", F.lit("x"))
    found = [tuple(r) for r in top_products(table, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 0), (0, 2, 2, 0), (0, 3, 3, 0)]
    mixed = spark.createDataFrame([(0, [2]), (1, []), (2, [-1]), (2, [-1])], "vec_id long, cells array<long>")
    found = [tuple(r) for r in top_products(mixed, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 0), (0, 2, 2, -2), (0, 3, 2, -2)]


def test_repeated_queries_ask_once(spark):
    table = spark.createDataFrame([(0, [3]), (0, [2]), (0, [2]), (1, [5]), (2, [-1])], "vec_id long, cells array<long>")
    found = [tuple(r) for r in top_products(table, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 10), (0, 2, 2, -2)]


def test_cutoffs_save_products(monkeypatch):
    """Pairs that reach the cutoff are exact, and vectors too short for it are never multiplied."""
    chance = np.random.default_rng(5)
    queries = chance.integers(-50, 50, (30, 8))
    vectors = chance.integers(-50, 50, (2000, 8)) // chance.integers(1, 40, (2000, 1))
    vectors[::3, 4:] = 0  # too short in one slice, but not as a whole
    scores = queries @ vectors.T
    cutoffs = np.sort(scores, axis=1)[:, -20]
    multiplied = []
    monkeypatch.setattr(search, "products", lambda a, b: multiplied.append(len(a) * b.size) or a @ b.T)
    at, found, total = search.reaching(queries, vectors, cutoffs)
    assert set(zip(at, found, strict=True)) == set(zip(*np.nonzero(scores >= cutoffs[:, None]), strict=True))
    assert (total == scores[at, found]).all()
    assert sum(multiplied) < 0.3 * len(queries) * vectors.size
    everything = search.reaching(queries, vectors, np.full(30, -(1 << 60)))
    assert len(everything[0]) == scores.size


def test_archives_hold_every_payload(spark, monkeypatch):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (5, "", "same"), (3, "u", None), (4, "u", ""), (-7, "u", "ü" * 9)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("refers_to", F.lit("x"))
    latest = {}
    for i, _, html in pages:
        latest[html or ""] = max(i, latest.get(html or "", i))
    found = {}
    for row in archive_round_trip(table).collect():
        assert row.page_id not in found
        found[row.page_id] = row
    assert len(found) == len(pages)
    for i, _, html in pages:
        payload, row, first = (html or "").encode(), found[i], latest[html or ""]
        assert row.stated_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.stated_bytes == len(payload)
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert row.data == (payload if first == i else b"")
    small = {r.page_id: r.record_type for r in archive_round_trip(table, least_bytes=5).collect()}
    assert set(small.values()) == {"response"}
    assert archive_round_trip(table.limit(0)).count() == 0


def test_long_payloads_travel_in_chunks(spark):
    html = "0123456789" * (warc.CHUNK_BYTES // 4)
    table = spark.createDataFrame([(1, "u", html), (None, "u", "x")], "page_id long, url string, html string")
    rows = sorted((r for r in archive_round_trip(table).collect() if r.page_id), key=lambda r: r.chunk)
    assert b"".join(r.data for r in rows).decode() == html
    assert [r.last for r in rows] == [False, False, True]
    assert rows[-1].digest_so_far == rows[0].stated_digest


def test_license_notices(spark):
    texts = [
        *ODD,
        (1, "Released under the MIT License. mit-license, MIT LICENSE"),
        (2, "Licensed under the Apache License, or the GNU General Public License (mit) licenses"),
        (3, "mit. licence mit; apache public license"),
        (4, "x " * 50 + next(t for label, t, _ in TEMPLATES if label == "bsd") + " general public license"),
        (5, "Licensed under CC BY-NC 4.0."),
        (6, "// SPDX-License-Identifier: BSD-3-Clause\n// see the Apache License, Version 2.0"),
    ]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    shown = {i: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in found.items()}
    assert shown[1] == (3, 3, 7, "mit", "mit")
    assert shown[2] == (2, 3, 8, "apache,gpl", "apache,gpl")
    assert shown[3] == (0, None, None, "", "")
    assert shown[4] == (1, 64, 64, "gpl", "bsd,gpl")
    assert shown[5] == (0, None, None, "", "cc-by,cc-by-nc")
    assert shown[6] == (1, 8, 8, "apache", "apache,apache-2.0,bsd-3-clause")
    assert [tuple(n) for n in found[6].notices] == [(0, 6, "bsd-3-clause"), (8, 2, "apache"), (8, 5, "apache-2.0")]
    assert all(shown[i] == (0, None, None, "", "") for i, _ in ODD)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {t for _, t, _ in TEMPLATES} >= set(BASE)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_notices_against_a_plain_search(spark):
    """Random runs of licence words, where templates overlap, repeat and break off, and one very long text."""
    chance = random.Random(8)
    pieces = [t for _, t, _ in TEMPLATES] + ["mit", "license", "public license", "version 2", "other words"]
    texts = [(i, " ".join(chance.choice(pieces) for _ in range(chance.randint(0, 12)))) for i in range(60)]
    texts.append((60, "filler " * 200_000 + "MIT License"))
    for row in scan_licenses(documents(spark, texts)).collect():
        words = texts[row.doc_id][1].lower().split()
        expected = set()
        for label, template, _ in TEMPLATES:
            key = template.split()
            starts = [i for i, w in enumerate(words) if w == key[0] and words[i : i + len(key)] == key]
            expected |= {(i, len(key), label) for i in starts}
        assert {tuple(n) for n in row.notices} == expected
        assert row.n_words == len(words)
