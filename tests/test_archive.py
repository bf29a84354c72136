"""Archive jobs against their reference SQL and the backfill laws."""

from __future__ import annotations

import json

import pytest

from reelsense.plans import archive as A
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_matches_reference(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(A.rebuild_from_archive(spark, d), d, A.REBUILD_FROM_ARCHIVE_SQL, json_columns=("snapshot",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_batches_match_reference(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(A.archive_duplicate_batches(spark, d), d, A.ARCHIVE_DUPLICATE_BATCHES_SQL)


def test_reclassify_keeps_genre_keys(spark, data_root):
    d = f"{data_root}/sf0.01"
    old = {r.topic: json.loads(r.snapshot) for r in A.rebuild_from_archive(spark, d).collect()}
    new = {r.topic: json.loads(r.snapshot) for r in A.reclassify_archive(spark, d).collect()}
    assert set(old["genre"]) == set(new["genre"])
    assert set(new) == set(old)
