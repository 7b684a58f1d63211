"""Small made-up documents with every odd case an operator must take."""

from __future__ import annotations

import random

ODD = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "one"),
    (905, "one"),
    (906, "0123 $$$ !!"),
    (907, "Ünï cödé — 日本語 🎉\x0b\x0c\r\nline"),
    (908, "tokens <|endoftext|> stand<|endoftext|>in text"),
]


def documents(spark, rows, **extra):
    """A table of documents with further columns whose names clash with the operators' own."""
    columns = "doc_id long, text string, kept string, component_id string, row string, n_words string, ids string"
    return spark.createDataFrame([(i, t, "x", "x", "x", None, "x") for i, t in rows], columns)


def words(seed: int, count: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefgh", k=chance.randint(2, 6))) for _ in range(count)]


def corpus(seed: int = 1, count: int = 60) -> list[tuple[int, str | None]]:
    """Texts with exact copies, near copies and shared passages, and the odd rows."""
    chance = random.Random(seed)
    passage = words(99, 70)
    rows = []
    for i in range(count):
        kind = i % 6
        text = words(i, chance.randint(60, 160))
        if kind == 1 and i > 6:
            text = rows[i - 6][1].split(" ")
        elif kind == 2 and i > 6:
            text = rows[i - 7][1].split(" ")
            for at in chance.sample(range(len(text)), 2):
                text[at] = "Changed"
        elif kind == 3:
            at = chance.randrange(len(text))
            text[at:at] = passage
        rows.append((i, " ".join(text)))
    return rows + ODD
