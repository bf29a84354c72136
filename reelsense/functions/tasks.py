"""Shipping the Python code that runs inside Spark tasks.

The few functions that run on executors (page parsing and dump splitting
per Arrow batch) live in modules registered here, so they are serialised
with the task by value and executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
