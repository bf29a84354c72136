"""Fingerprints of movies that ignore how their JSON is written."""

from __future__ import annotations

import hashlib
import json
from decimal import Context

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsense.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)

EXACT = Context(prec=400)
NUMBER = "\ud800"  # cannot occur in a UTF-8 text, so no string looks like a number


def same_number(spelling: str) -> str:
    """One text for all spellings of a number: 8, 8.0 and 80e-1 agree."""
    number = EXACT.create_decimal(spelling)
    return NUMBER + ("0" if number.is_zero() else str(number.normalize(EXACT)))


def movie_digest(movie: str) -> str:
    """Digest of a JSON object that ignores member order, white space, escapes, number spelling and the reviews' ``sentiment``."""
    value = json.loads(movie, parse_int=same_number, parse_float=same_number, parse_constant=lambda c: NUMBER + c)
    reviews = value.get("reviews")
    for review in reviews if isinstance(reviews, list) else []:
        if isinstance(review, dict):
            review.pop("sentiment", None)
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()


def movie_fingerprint(movie: Column) -> Column:
    """The digest of a JSON text column; of a VARIANT pass ``to_json``.

    Member order and escapes could be normalised with built-in functions, spelled-out exponents at
    any depth cannot, so texts go to Python in Arrow batches.
    """
    @F.pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(movie_digest, na_action="ignore")

    return digests(movie)
