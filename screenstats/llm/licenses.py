"""Licence notices in texts, found through an index of rare licence words.

Every notice below is a template of words.  The index keeps a template's
highest-IDF words with their positions.  A text's occurrences of these words
are looked up, and where all rare words of a template point to the same start,
the template's mandatory key phrase is verified word by word.  Everything is
DataFrame expressions; texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenstats.session import IterationStore

#: SPDX identifiers, as in lines like "SPDX-License-Identifier: Apache-2.0".
IDENTIFIERS = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
    "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)

#: Label, template and, if it is shorter than the template, its mandatory phrase.
TEMPLATES = (
    # names
    ("mit", "mit license", None),
    ("apache", "apache license", None),
    ("gpl", "general public license", None),
    ("agpl", "affero general public license", None),
    ("lgpl", "lesser general public license", None),
    ("mpl", "mozilla public license", None),
    ("epl", "eclipse public license", None),
    ("boost", "boost software license", None),
    ("zlib", "zlib license", None),
    ("artistic", "artistic license", None),
    ("cc-by", "licensed under cc by", None),
    ("cc-by", "creative commons attribution", None),
    ("cc-by-nc", "licensed under cc by nc", None),
    ("cc-by-nc", "creative commons attribution noncommercial", None),
    ("cc-by-sa", "licensed under cc by sa", None),
    ("cc-by-sa", "creative commons attribution sharealike", None),
    # names with a version
    ("apache-2.0", "apache license version 2 0", None),
    ("gpl-2.0", "gnu general public license version 2", None),
    ("gpl-3.0", "gnu general public license version 3", None),
    ("lgpl-2.1", "gnu lesser general public license version 2 1", None),
    ("lgpl-3.0", "gnu lesser general public license version 3", None),
    ("agpl-3.0", "gnu affero general public license version 3", None),
    ("mpl-2.0", "mozilla public license v 2 0", None),
    ("bsd-2-clause", "bsd 2 clause license", None),
    ("bsd-3-clause", "bsd 3 clause license", None),
    ("cc0-1.0", "cc0 1 0 universal", None),
    # sentences of notices
    (
        "gpl-2.0",
        "gnu general public license as published by the free software foundation either version 2 of the license",
        None,
    ),
    (
        "gpl-3.0",
        "gnu general public license as published by the free software foundation either version 3 of the license",
        None,
    ),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse or promote products derived from this software without specific prior written permission",
        "endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must display the following acknowledgement",
        "all advertising materials mentioning features or use of this software",
    ),
    *((name.lower(), "spdx license identifier " + name.lower().replace("-", " ").replace(".", " "), None) for name in IDENTIFIERS),
)

#: Templates that every scan reports as places, by their label.
BASE = ("mit license", "apache license", "general public license")

#: Rare words per template.
RARE_WORDS = 3

#: Runs of digits, ASCII letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_REACH = max(len(t.split()) for _, t, _ in TEMPLATES)


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests)


def _index(frequencies: dict[str, int]) -> list[tuple]:
    """Postings of the rarest words: word, template, label, position, rare words, phrase and its position."""
    postings = []
    for number, (label, template, phrase) in enumerate(TEMPLATES):
        words, key = template.split(), (phrase or template).split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        first = {w: i for i, w in reversed(list(enumerate(words)))}
        rare = sorted(first, key=lambda w: (frequencies.get(w, 0), w))[:RARE_WORDS]
        postings += [(w, number, label, first[w], len(rare), key, at, template in BASE) for w in rare]
    return postings


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every text.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Words are runs of digits, letters and non-ASCII characters with
    A-Z lower-cased.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_base`` (places of the phrases in BASE), ``first_word`` and
    ``last_word`` (their smallest and largest start; null without one),
    ``base_labels``, ``labels`` (of all templates; both comma-joined and
    sorted), ``score`` (how rare the found notices' words are: 1 for words
    in no other text, 0 without a notice) and ``notices`` (``start`` in words,
    ``words`` and ``label`` of every notice, in order).  Notices may overlap: a
    name with its version is also the name alone, and the four-clause BSD
    licence holds the sentences of the shorter ones.

    Null and empty texts have no words and no notices.  Rows that repeat a
    doc_id share their places; a row without a doc_id gets none.
    """
    spark = docs.sparkSession
    store = IterationStore(spark, "licenses")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    vocabulary = sorted({w for _, t, _ in TEMPLATES for w in t.split()})
    words = texts.select("doc_id", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("words"))
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    sizes = store.save(words.select("doc_id", F.size("words").cast("long").alias("n_words"), known.alias("known")), "sizes")
    counts = sizes.select(F.explode("known").alias("word")).groupBy("word").count().collect()  # one row per licence word
    frequencies = {r["word"]: r["count"] for r in counts}

    postings = _index(frequencies)
    rare = sorted({p[0] for p in postings})
    index = spark.createDataFrame(
        postings, "word string, template int, label string, place int, needed int, phrase array<string>, at int, base boolean"
    )
    lower = F.lower("text")
    rarest = {p[1]: p[0] for p in reversed(postings)}  # each template's first posting
    may_match = _any([lower.contains(word) for word in sorted(set(rarest.values()))])
    plain = F.translate("text", _UPPER, _LOWER)
    words = texts.where(may_match).select("doc_id", F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)).alias("words"))

    def near(word: Column, position: Column) -> Column:
        """A rare word's place, with the words around it."""
        begin = F.greatest(position - _REACH, F.lit(0))
        around = F.slice("words", begin + 1, F.lit(2 * _REACH + 1))
        return F.when(word.isin(rare), F.struct(word.alias("word"), position.alias("position"), begin.alias("begin"), around.alias("around")))

    hits = words.select("doc_id", F.explode(F.filter(F.transform("words", near), lambda h: h.isNotNull())).alias("hit"))
    start = F.col("position") - F.col("place")
    phrase_at = start + F.col("at") - F.col("begin")
    verified = (phrase_at >= 0) & (F.slice("around", F.greatest(phrase_at, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    found = (
        hits.select("doc_id", "hit.*")
        .join(F.broadcast(index), "word")  # a few postings per template
        .where(verified)
        .groupBy("doc_id", "template", "label", "base", "needed", start.alias("start"))
        .agg(F.count_distinct("word").alias("rare"))
        .where("rare = needed")
    )
    total = max(sizes.count(), 1)
    commonness = {
        number: max(frequencies.get(p[0], 0) for p in postings if p[1] == number) / total for number in range(len(TEMPLATES))
    }
    rarity = F.element_at(F.create_map(*(F.lit(x) for n, c in commonness.items() for x in (n, 1.0 - c))), F.col("template"))
    length = F.element_at(F.array(*(F.lit(len(t.split())) for _, t, _ in TEMPLATES)), F.col("template") + 1)
    notice = F.struct(F.col("start").cast("long").alias("start"), length.alias("words"), "label")
    place, base_label = F.when(F.col("base"), F.col("start")), F.when(F.col("base"), F.col("label"))
    notices = found.groupBy("doc_id").agg(
        F.count(place).alias("n_base"),
        F.min(place).cast("long").alias("first_word"),
        F.max(place).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(base_label)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max(rarity).alias("score"),
        F.sort_array(F.collect_set(notice)).alias("notices"),
    )
    return (
        sizes.drop("known")
        .join(notices, "doc_id", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .withColumn("notices", F.coalesce("notices", F.array().cast("array<struct<start:bigint,words:int,label:string>>")))
    )
