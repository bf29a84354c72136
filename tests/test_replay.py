"""Dump-file replay: member splitting rules and publishing order."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reelsense.operators.dumps import split_members
from reelsense.plans import replay as R


def test_split_members_rules():
    err, members = split_members('{"a": {"x": {}}, "b": 2, "a": {"y": [1, {"z": 1, "z": 2}], "e": []}}')
    assert err is None
    assert [(p, k) for p, k, _ in members] == [(1, "b"), (2, "a")]
    assert json.loads(members[1][2]) == {"y": [1, {"z": 2}], "e": []}
    assert split_members("[1, 2]")[0] == "not_object"
    assert split_members('{"a": ')[0] == "json"
    assert split_members("{}") == (None, [])


def test_replay_against_python_parse(spark, data_root):
    import pandas as pd
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        files = pd.read_parquet(f"{d}/dump_files.parquet")
        expected = {}
        for path, content in zip(files.path, files.content):
            try:
                obj = json.loads(content)
            except ValueError:
                continue
            if isinstance(obj, dict):
                for k, v in obj.items():
                    expected[(path, k)] = v
        got = {(r.path, r.key): r for r in R.replay_dump_files(spark, d).collect()}
        assert set(got) == set(expected)
        for k, movie in expected.items():
            if isinstance(movie, dict):
                assert got[k].budget == movie.get("budget")
                assert got[k].title == (movie.get("title") if isinstance(movie.get("title"), str) else None)


def test_fetch_with_replay_order(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = R.fetch_with_replay(spark, d).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(len(rows)))
    sources = [r.source for r in rows]
    assert sources == sorted(sources, key=lambda s: s != "dump")
    crawl_pos = [int(r.ref) for r in rows if r.source == "crawl"]
    assert crawl_pos == sorted(crawl_pos)
    dumps = [r.ref for r in rows if r.source == "dump"]
    assert len(dumps) == R.replay_dump_files(spark, d).count()
