"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os

from reelsense import cli


def test_jobs_cover_the_plans():
    names = set(cli.jobs())
    assert {"genre_sentiment", "budget_rows", "stream_leaderboards", "train_sentiment_model"} <= names
    assert not any(n.startswith("_") for n in names)


def test_main_writes_result(spark, data_root, scratch):
    out = os.path.join(scratch, "genre")
    cli.main(["genre_sentiment", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() > 0
