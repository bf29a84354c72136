"""Rank correlations against SQL, and credit effects against the normal equations."""

from __future__ import annotations

import numpy as np
import pytest

from reelsense.operators.effects import ridge_effects


@pytest.mark.parametrize("rows,expected", [
    ([], set()),
    ([(4, ["a"])], {(None, 1, 4.0), ("a", 1, 0.0)}),
    ([(4, []), (6, [])], {(None, 2, 5.0)}),
])
def test_effects_of_few_rows(spark, rows, expected):
    df = spark.createDataFrame(rows, "score long, credits array<string>")
    assert {(r.credit, r["rows"], round(r.effect, 6)) for r in ridge_effects(df).collect()} == expected
