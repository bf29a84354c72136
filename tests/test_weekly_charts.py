"""Weekly charts equal their reference for any batching, and a late message corrects two weeks."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from reelsense.plans.streams import WEEKLY_CHARTS_SQL, weekly_charts
from reelsense.sinks import published_batches
from reelsense.sources import topic_stream
from reelsense.streaming.charts import chart_stream, current_charts
from tests.oracle import assert_same
from tests.test_streaming import _reveal, _split_topic

TOPIC = "partition int, offset long, ts timestamp, key string, value string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_charts_match_reference(spark, data_root, folder):
    assert_same(weekly_charts(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", WEEKLY_CHARTS_SQL)


def test_charts_in_small_batches_after_a_restart(spark, data_root, tmp_path):
    work = str(tmp_path)
    paths = _split_topic(f"{data_root}/sf0.001/save_messages.parquet", work, "save_messages", 3)
    for upto in (2, 3):
        _reveal(paths, upto)
        chart_stream(topic_stream(spark, work, "save", 1), work + "/out", work + "/ck", {"availableNow": True}).awaitTermination()
    assert_same(current_charts(spark, work + "/out"), f"{data_root}/sf0.001", WEEKLY_CHARTS_SQL)


def _message(offset: int, day: str, actor: str, positives: int):
    """A made-up movie whose score is 10 or less by its share of positive reviews."""
    reviews = [{"title": "", "score": 1, "content": "", "sentiment": int(i < positives)} for i in range(10)]
    movie = {"budget": 1, "gross": 1, "title": "t", "genres": [], "score": 1, "year": 0, "actors": [actor], "reviews": reviews}
    return 0, offset, dt.datetime.fromisoformat(day + "T00:00:00+00:00"), None, json.dumps(movie)


def test_late_message_corrects_its_week_and_the_next(spark, tmp_path):
    work = str(tmp_path)
    batches = [
        [_message(0, "2026-03-02", "A", 5), _message(1, "2026-03-08", "B", 7), _message(2, "2026-03-09", "A", 9),
         _message(3, "2026-03-16", "A", 1)],
        [_message(4, "2026-03-03", "A", 10), _message(5, "2026-03-02", "C", 9)],  # late, for the first week
    ]
    for rows in batches:
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(work + "/save_messages.parquet")
        chart_stream(topic_stream(spark, work, "save"), work + "/out", work + "/ck", {"availableNow": True}).awaitTermination()
    published = published_batches(spark, work + "/out/charts", "parquet")
    assert {str(r.week) for r in published.where("batch_id = 1").collect()} == {"2026-03-02", "2026-03-09"}
    first, second, third = "2026-03-02", "2026-03-09", "2026-03-16"
    actors = current_charts(spark, work + "/out").where("dimension = 'actor'").collect()
    assert sorted((str(r.week), r["rank"], r.key, r.avg_score, r.previous_rank) for r in actors) == [
        (first, 1, "C", 9, None), (first, 2, "A", 7, None), (first, 3, "B", 7, None), (second, 1, "A", 9, 2), (third, 1, "A", 1, 1)]
    assert published.where("batch_id = 0 AND week = '2026-03-09'").first().previous_rank == 2
