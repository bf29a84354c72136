"""Product quantisation against comparing every part with every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from reelsense.llm.metric_tree import assign, build_tree
from reelsense.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(points, entries):
    return np.array([min(range(len(entries)), key=lambda e: (int(((p - entries[e]) ** 2).sum()), e)) for p in points])


@pytest.mark.parametrize("low,high,width,rows", [(-5, 5, 3, 700), (-300, 300, 8, 500), (-2**24, 2**24, 4, 200), (7, 8, 2, 90)])
def test_trees_find_the_nearest_entry(low, high, width, rows):
    points = np.random.default_rng(3).integers(low, high, (rows, width))
    points[::5] = points[0]  # a frequent vector, also twice among the entries
    entries = points[:40].copy()
    tree = build_tree(points)
    found, counts, sums = assign(tree, entries)
    assert np.array_equal(tree.points, points[tree.order])
    assert np.array_equal(found, nearest(tree.points, entries))
    assert np.array_equal(counts, np.bincount(found, minlength=40))
    assert all(np.array_equal(sums[e], tree.points[found == e].sum(0)) for e in range(40))


def test_codes_equal_a_plain_recomputation(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 0.1, 8).astype(np.float32)], i % 3 or None, "x") for i in range(600)]
    odd = [(1000, None, 1, "x"), (1001, [None] * 8, 1, "x"), (1002, [float("nan")] * 8, 1, "x"),
           (-5, [float("inf")] + [0.0] * 7, 1, "x"), (1003, [], 1, "x"), (1004, [1.0], 1, "x")]
    (spark.createDataFrame(rows + [rows[0]] + odd, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet")))
    kept = [rows[0]] + rows
    whole = np.floor(1024 * np.array([r[1] for r in kept])).astype(int)
    parts = [whole[:, 2 * p:2 * p + 2] for p in range(4)]
    books = [p[:256].copy() for p in parts]
    for _ in range(4):
        for part, book in zip(parts, books):
            at = nearest(part, book)
            for e in set(at):
                book[e] = part[at == e].sum(0) // (at == e).sum()
    codes = np.array([nearest(part, book) for part, book in zip(parts, books)])
    errors = sum(((part - book[at]) ** 2).sum(1) for part, book, at in zip(parts, books, codes))
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.reshape(-1)).encode()).hexdigest()
    by_label = {label: sum(int(e) for r, e in zip(kept, errors) if r[2] == label) for label in (None, 1, 2)}
    want = sorted((r[0], bytes(codes[:, i].tolist()).hex(), int(errors[i]), by_label[r[2]], digest) for i, r in enumerate(kept))
    got = vector_codes(spark, str(tmp_path)).select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert sorted(map(tuple, got)) == want


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "x")], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes(spark, str(tmp_path)).collect() == []
