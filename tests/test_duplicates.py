"""Movies and people entered twice, and the characters people played."""

import json
import random

import pytest
from screenstats.plans.characters import character_keys, character_portrayals


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_character_keys():
    assert character_keys('["Zo\\u00eb", " ZOE\\u0308 ", "", "The  Cat"]') == ["the cat", "zoë"]
    for text in ("", "Ann", '"Ann"', '["Ann"', '["Ann"] x', '["Ann", 1]', '{"a": "Ann"}', "[null]", "[]", "[" * 100_000):
        assert character_keys(text) == []
    assert character_keys('["\\ud800"]') == ["?"]
