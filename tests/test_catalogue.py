"""Film catalogue, lost movies, repairs and the compacted archive; messages are made up for the tests."""

from __future__ import annotations

import copy
import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelsense.operators.fingerprints import movie_digest
from reelsense.operators.repairs import repair_movies
from reelsense.plans import archive as A
from reelsense.plans import topics as T
from tests.oracle import assert_same

TOPIC = "partition int, offset long, ts timestamp, key string, value string"
REVIEW = {"title": "t", "score": 7.5, "content": "c", "sentiment": 1}
MOVIE = {"budget": 5, "gross": 6, "title": "T", "genres": ["g"], "score": 8.0, "year": 2001, "director": "D",
         "actors": ["a"], "reviews": [REVIEW]}


def topic(spark, folder, name, values):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(0, i, at + dt.timedelta(hours=i), None, v if v is None or isinstance(v, str) else json.dumps(v))
            for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC).write.parquet(f"{folder}/{name}_messages.parquet")


def test_digest_ignores_only_spelling():
    one = '{"a": 8, "b": [1.50, "\\u00e9"], "reviews": [{"x": 0, "sentiment": 1}, 5]}'
    assert movie_digest(one) == movie_digest('{"reviews":[{"sentiment":0,"x":-0.0},5e0],"b":[15e-1,"é"],"a":8.0}')
    others = [one.replace("8", '"8"'), one.replace("1.50", "1.51"), one.replace('"x"', '"X"'), one.replace("}, 5", "}, 6"),
              one.replace('"a"', '"sentiment"'), '{"reviews": 1}', '{"reviews": 10000000000000000000000000000000000001}']
    assert len({movie_digest(text) for text in [one, *others]}) == 8


BROKEN = [  # a change to the valid movie, and what repair makes of the changed fields; None where it is impossible
    ({"title": 5}, {"title": ""}),
    ({"genres": ["a", None]}, {"genres": []}),
    ({"actors": "a"}, {"actors": []}),
    ({"director": 7}, {"director": ""}),
    ({"director": None, "title": None}, {"director": None, "title": ""}),
    ({"score": "7.4"}, {"score": 7.4}),
    ({"score": " 7.4"}, {"score": 0.0}),
    ({"score": "7,4", "year": "2001"}, {"score": 0.0}),
    ({"year": "2001.5"}, {"year": 0}),
    ({"year": 99999999999}, {"year": 0}),
    ({"year": "x", "score": 3}, {"year": 0, "score": 3.0}),
    ({"budget": "5"}, None),
    ({"gross": 1.5}, None),
    ({"reviews": {}}, None),
    ({"reviews": [5, REVIEW | {"title": 1}, REVIEW | {"score": "1"}, {"title": "t"}, REVIEW, REVIEW | {"sentiment": 2},
                  REVIEW | {"sentiment": True}]},
     {"reviews": [REVIEW, REVIEW | {"sentiment": None}, REVIEW | {"sentiment": None}]}),
]


def test_every_kind_of_repair(spark):
    values = [json.dumps(MOVIE | change) for change, _ in BROKEN] + [json.dumps(MOVIE), None, "[]", "{bad"]
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)] * 2, "partition int, offset long, value string")
    found = {r.offset: r.asDict(True) for r in repair_movies(rows).collect()}
    assert set(found) == set(range(len(BROKEN)))
    for i, (_, want) in enumerate(BROKEN):
        fields = {k: v for k, v in found[i].items() if k in MOVIE}
        assert found[i]["repaired"] == (want is not None)
        assert fields == (dict.fromkeys(MOVIE) if want is None else copy.deepcopy(MOVIE) | want), BROKEN[i]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compacted_archive_matches_reference(spark, data_root, folder):
    assert_same(A.compact_archive(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", A.COMPACT_ARCHIVE_SQL)


def test_compacting_again_adds_only_new_files(spark, tmp_path):
    day = 86_400_000
    rows = [(f"/archive/save-{n * day // 2}.txt/part-00000", line) for n in range(6) for line in ("(null,{\n})", "x", "x", "")]
    rows += [("/elsewhere", "(null,"), ("/archive/save-99999999999999999999.txt/part-00000", ")")]
    lines = spark.createDataFrame(rows, "path string, line string").repartition(5)
    early = F.col("path") < f"/archive/save-{day}"
    for part in (lines.where(early), lines, lines, lines.limit(0)):
        found = A.compact_lines(part, f"{tmp_path}/compact")
    assert found.count() == len(rows)
    assert Counter(str(r.day) for r in found.collect()) == {"1970-01-01": 8, "1970-01-02": 8, "1970-01-03": 8, "None": 2}
    assert {r.message for r in found.collect()} == {"{\n}", "x", "", "(null,", ")"}
    assert len(glob.glob(f"{tmp_path}/compact/batch_id=*")) == 2
    assert max(len(glob.glob(day + "/*.parquet")) for day in glob.glob(f"{tmp_path}/compact/batch_id=*/lines/day=*")) == 1
    assert A.compact_lines(lines.limit(0), f"{tmp_path}/none").count() == 0
