"""Run one job from the command line and write its result.

    spark-submit reelsense/cli.py genre_sentiment /data/film /out/genre_sentiment [--format parquet]

Every job of ``reelsense.plans`` taking ``(spark, data_dir)`` can be named.
Set ``spark.checkpoint.dir`` to shared storage on a cluster; jobs put their
side outputs (rejects, topic folders, models, stream checkpoints) there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from reelsense.plans import archive, catalogue, crawl, enrich, leaderboards, pipeline, replay, sentiment, streams, topics

PLAN_MODULES = (leaderboards, topics, sentiment, enrich, crawl, replay, pipeline, archive, streams, catalogue)


def jobs() -> dict:
    """Public functions of the plan modules taking ``(spark, data_dir)`` and returning a DataFrame."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    from reelsense.session import build_session

    available = jobs()
    parser = argparse.ArgumentParser(description="Run a reelsense job and write its result.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
