"""Truncated means by key over scored movies.

Every aggregate here is a mergeable (sum, count) pair, so Spark aggregates
partially on the map side before the shuffle; a hot key (one director in a
third of the movies) costs one partial row per task, not a skewed reducer.
Sums are exact 64-bit integers or decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("genre", "director", "actor", "year")


def contributions(movies: DataFrame, dimension: str, score_col: str = "sentiment_score") -> DataFrame:
    """Rows ``(key, score)`` that one dimension receives from each movie.

    genre and actor: one row per list entry (repeats count, empty lists give
    none); director: movies whose director is not null ('' is a director);
    year: movies with year > 0.
    """
    s = F.col(score_col).alias("score")
    if dimension == "genre":
        return movies.select(F.explode("genres").alias("key"), s)
    if dimension == "actor":
        return movies.select(F.explode("actors").alias("key"), s)
    if dimension == "director":
        return movies.where(F.col("director").isNotNull()).select(F.col("director").alias("key"), s)
    if dimension == "year":
        return movies.where(F.col("year") > 0).select(F.col("year").alias("key"), s)
    raise ValueError(f"unknown dimension {dimension!r}")


def truncated_mean(total: Column, count: Column) -> Column:
    """floor(total / count) for non-negative integer totals, as INT, in exact integer division."""
    return F.call_function("div", total.cast("long"), count.cast("long")).cast("int")


def truncated_mean_by_key(pairs: DataFrame, keys: list[str] | tuple[str, ...] = ("key",),
                          value_col: str = "score") -> DataFrame:
    """``movies`` (contributions), ``total`` and ``avg_score = floor(total / movies)`` per key."""
    return (pairs.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("movies"), F.sum(value_col).cast("long").alias("total"))
            .withColumn("avg_score", truncated_mean(F.col("total"), F.col("movies"))))


def dimension_means(movies: DataFrame, dimension: str) -> DataFrame:
    """``key, movies, total, avg_score`` for one dimension."""
    return truncated_mean_by_key(contributions(movies, dimension))


def all_dimension_contributions(movies: DataFrame, score_col: str = "sentiment_score") -> DataFrame:
    """All four dimensions as ``(dimension, key, score)`` rows from one pass over the movies.

    Each movie is turned into an array of (dimension, key) structs and inlined,
    so a single aggregate serves every dimension with one shuffle.
    """
    def entries(dimension: str, keys: Column) -> Column:
        return F.transform(keys, lambda k: F.struct(F.lit(dimension).alias("dimension"), k.alias("key")))

    director = F.when(F.col("director").isNotNull(), F.array(F.col("director"))).otherwise(F.array().cast("array<string>"))
    year = F.when(F.col("year") > 0, F.array(F.col("year").cast("string"))).otherwise(F.array().cast("array<string>"))
    all_entries = F.concat(
        entries("genre", F.coalesce(F.col("genres"), F.array().cast("array<string>"))),
        entries("director", director),
        entries("actor", F.coalesce(F.col("actors"), F.array().cast("array<string>"))),
        entries("year", year),
    )
    return movies.select(F.col(score_col).alias("score"), F.inline(all_entries))


def all_dimension_means(movies: DataFrame) -> DataFrame:
    """``dimension, key, movies, total, avg_score`` for genre, director, actor and year in one aggregate."""
    return truncated_mean_by_key(all_dimension_contributions(movies), keys=("dimension", "key"))


def global_means(movies: DataFrame) -> DataFrame:
    """One row: ``movies``, ``score_avg`` (exact decimal rating sum) and ``sentiment_avg``; none when empty.

    An ungrouped aggregate: partial sums per task, one final row.
    """
    agg = movies.agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("score_exact").alias("__score_sum"),
        F.sum("sentiment_score").cast("long").alias("__sentiment_sum"),
    )
    return (agg.where(F.col("movies") > 0)
            .select("movies",
                    F.floor(F.col("__score_sum") / F.col("movies")).cast("int").alias("score_avg"),
                    truncated_mean(F.col("__sentiment_sum"), F.col("movies")).alias("sentiment_avg")))


def dimension_totals(movies: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``dimension, key, movies, total`` for the four dimensions and ``global`` in one aggregate.

    With ``by`` there is a total for each combination of these columns as well, which come first.

    ``global`` has keys ``score`` (the exact rating sum) and ``sentiment``.
    Every movie becomes one array of (dimension, key, value) entries, inlined
    in a single pass.  Totals are DECIMAL(38,10) so that ratings sum exactly;
    every other total is a whole number.
    """
    value_type = "decimal(38,10)"

    def entries(dimension: str, keys: Column) -> Column:
        return F.transform(keys, lambda k: F.struct(F.lit(dimension).alias("dimension"), k.alias("key"),
                                                    F.col("sentiment_score").cast(value_type).alias("value")))

    empty = F.array().cast("array<string>")
    director = F.when(F.col("director").isNotNull(), F.array(F.col("director"))).otherwise(empty)
    year = F.when(F.col("year") > 0, F.array(F.col("year").cast("string"))).otherwise(empty)
    global_entries = F.array(
        F.struct(F.lit("global").alias("dimension"), F.lit("score").alias("key"),
                 F.col("score_exact").cast(value_type).alias("value")),
        F.struct(F.lit("global").alias("dimension"), F.lit("sentiment").alias("key"),
                 F.col("sentiment_score").cast(value_type).alias("value")))
    all_entries = F.concat(entries("genre", F.coalesce(F.col("genres"), empty)), entries("director", director),
                           entries("actor", F.coalesce(F.col("actors"), empty)), entries("year", year),
                           global_entries)
    return (movies.select(*by, F.inline(all_entries)).groupBy(*by, "dimension", "key")
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("value").alias("total")))
