"""Text jobs against brute-force pandas versions over the same tables."""

from collections import Counter

import pandas as pd
import pytest
import regex

from screenstats import jobs
from tests.compare import norm


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def as_multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def test_title_search_rejects_blank_phrase(spark, folder):
    with pytest.raises(ValueError):
        jobs.title_search(spark, folder, phrase=" \t ")
