"""Ranked search against scoring every document for every item; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from reelsense.llm.lexical_search import search

DOCS, ITEMS = "doc_id long, text string, score long", "item_id long, text string, rank int"
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def every_score(docs, items, best):
    counted = [(doc_id, Counter(terms(text)), len(terms(text))) for doc_id, text, _ in docs]
    N, L = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item_id, texts in items.items():
        scored = []
        for doc_id, c, n in counted:
            m = 100 - 25 + 25 * n * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for text in texts for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 24, 40])
def test_search_equals_scoring_everything(spark, block_bytes):
    rng = random.Random(2)
    words = ["Film", "film", "films", "über", "Über", "ÉTÉ", "x", "7", "a_b", "a", "b", "naïve", "日本", "ſ", "İ", "the"]
    docs = [(i, rng.choice([" ", "-", "\x00", "\n"]).join(rng.choices(words, k=rng.randint(0, 30))), 0) for i in range(150)]
    docs += [(7, "film film", 0), (7, "film film", 0), (None, "film", 0), (200, None, 0), (201, "", 0), (202, "?!", 0)]
    docs += [(300 + i, "the same text", 0) for i in range(60)] + [(9007199254740993, "x " * 5000, 0)]
    items = [(1, "film the FILM", 0), (2, "über a日本", 0), (3, "unknown", 0), (4, None, 0), (5, "...", 0), (6, "same", 0),
             (6, "same", 0), (8, "a_b x", 0), (8, "naïve", 0), (None, "7", 0)]
    pooled = {1: ["film the film"], 2: ["über a日本"], 3: ["unknown"], 6: ["same"], 8: ["a_b x", "naïve"], None: ["7"]}
    found = search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), 20, block_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(every_score(docs, pooled, 20), key=repr)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert search(docs.limit(0), items).collect() == [] and search(docs, items.limit(0)).collect() == []
