"""Topic profiling jobs against their reference SQL."""

from __future__ import annotations

import json

import pytest

from reelsense.plans import topics as T
from tests.oracle import assert_same

CASES = [
    (T.message_kinds, T.MESSAGE_KINDS_SQL),
    (T.duplicate_deliveries, T.DUPLICATE_DELIVERIES_SQL),
    (T.late_messages, T.LATE_MESSAGES_SQL),
    (T.partition_summary, T.PARTITION_SUMMARY_SQL),
    (T.review_texts, T.REVIEW_TEXTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_normalize_matches_parsed(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(T.payload_normalize(spark, data_dir), data_dir, T.PAYLOAD_NORMALIZE_SQL, json_columns=("movie",))


def test_late_messages_across_chunks(spark):
    from reelsense.operators.topic_health import late_messages
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    rows = [("raw", 0, o, t0 + dt.timedelta(seconds=s)) for o, s in [(0, 10), (1, 5), (2, 20), (3, 15), (4, 30)]]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp")
    got = sorted((r.offset, r.lateness_us) for r in late_messages(df, chunk=2).collect())
    assert got == [(1, 5_000_000), (3, 5_000_000)]


def test_payload_normalize_splits_arrays(spark, scratch):
    from reelsense.operators.messages import normalize_payloads
    values = ['{"title": "A"}', '[{"title": "B"}, 3, {"title": "C"}]', '{bad', '', '[]', 'null', None, '  ']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    out = normalize_payloads(df).selectExpr("offset", "item", "to_json(movie_v) AS movie").collect()
    got = sorted((r.offset, r.item, json.loads(r.movie)["title"]) for r in out)
    assert got == [(0, 0, "A"), (1, 0, "B"), (1, 2, "C")]
