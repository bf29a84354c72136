"""Attach review sentiments to raw movie objects without losing any other field.

Movies stay VARIANT objects: the review list is rebuilt with a ``sentiment``
member per review object, and every other member, unknown ones included,
is carried over as parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVIE_KEY = ["partition", "offset", "item"]


def has_reviews(movie_col: str = "movie_v"):
    """The movie's ``reviews`` member is a non-empty JSON array."""
    return F.expr(f"coalesce(schema_of_variant(variant_get({movie_col}, '$.reviews')) LIKE 'ARRAY%', false) "
                  f"AND size(variant_get({movie_col}, '$.reviews', 'array<variant>')) > 0")


def collect_labels(labelled_reviews: DataFrame, key: list[str] = MOVIE_KEY) -> DataFrame:
    """``key, labels``: each movie's review sentiments in review order (one shuffle on the movie key)."""
    return (labelled_reviews.groupBy(*key)
            .agg(F.array_sort(F.collect_list(F.struct("review_pos", "sentiment"))).alias("labels")))


def attach_sentiments(movies: DataFrame, labels: DataFrame, key: list[str] = MOVIE_KEY,
                      movie_col: str = "movie_v") -> DataFrame:
    """``key, value``: the movie as JSON text with review ``i`` given ``labels[i].sentiment``."""
    set_review = (
        "(r, i) -> CASE WHEN coalesce(schema_of_variant(r) LIKE 'OBJECT%', false) THEN "
        "to_variant_object(map_concat("
        "map_filter(variant_get(r, '$', 'map<string,variant>'), (k, x) -> k != 'sentiment'), "
        "map('sentiment', CAST(labels[i].sentiment AS VARIANT)))) ELSE r END")
    reviews = f"transform(variant_get({movie_col}, '$.reviews', 'array<variant>'), {set_review})"
    rebuilt = (f"to_json(to_variant_object(map_concat("
               f"map_filter(variant_get({movie_col}, '$', 'map<string,variant>'), (k, x) -> k != 'reviews'), "
               f"map('reviews', to_variant_object({reviews})))))")
    return movies.join(labels, key).select(*key, F.expr(rebuilt).alias("value"))
