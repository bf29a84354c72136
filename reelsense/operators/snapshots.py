"""Dashboard snapshots: a result folded into one JSON object of key to integer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.operators.ranking import top_k

SNAPSHOT_TOPICS = ("genre", "director", "actors", "years", "score")
SNAPSHOTS = "topic string, snapshot string"


def leaderboard_snapshots(movies: DataFrame, k: int = 10) -> DataFrame:
    """The five snapshots from scored movies: every genre, top k directors, actors and years, and the global pair.

    One aggregate over (dimension, key) feeds all five; it is checkpointed
    once so the five branches read it instead of recomputing the movies.
    """
    from reelsense.operators.aggregates import dimension_totals
    from reelsense.session import materialize
    return snapshots_from_totals(materialize(dimension_totals(movies)), k)


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows ``(topic, key, value, year)`` from snapshot objects.

    A snapshot that is not a JSON object of integers gives no rows.  ``year``
    is the key read as an integer for topic ``years``.
    """
    v = F.expr("try_parse_json(snapshot)")
    typed = snapshots.select("topic", v.alias("__v"))
    is_int_object = F.expr(
        "coalesce(schema_of_variant(__v) LIKE 'OBJECT%', false) AND "
        "forall(map_values(variant_get(__v, '$', 'map<string,variant>')),"
        " x -> coalesce(schema_of_variant(x) IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT'), false)"
        " AND try_variant_get(x, '$', 'int') IS NOT NULL)")
    members = typed.where(is_int_object).select(
        "topic", F.explode(F.expr("variant_get(__v, '$', 'map<string,int>')")).alias("key", "value"))
    return members.withColumn("year", F.when(F.col("topic") == "years", F.expr("try_cast(key AS INT)")))


def means_from_totals(state: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``dimension, key, movies, total, avg_score`` from running (dimension, key, movies, total) rows.

    Columns named in ``by`` come first.
    """
    return (state.where(F.col("dimension") != "global")
            .select(*by, "dimension", "key", "movies", F.col("total").cast("long").alias("total"),
                    F.floor(F.col("total") / F.col("movies")).cast("int").alias("avg_score")))


def global_from_totals(state: DataFrame) -> DataFrame:
    """One row ``movies, score_avg, sentiment_avg`` from the running ``global`` rows; none before any movie."""
    g = state.where(F.col("dimension") == "global")
    agg = g.agg(F.max(F.when(F.col("key") == "score", F.col("movies"))).alias("movies"),
                F.max(F.when(F.col("key") == "score", F.col("total"))).alias("__s"),
                F.max(F.when(F.col("key") == "sentiment", F.col("total"))).alias("__t"))
    return (agg.where(F.col("movies") > 0)
            .select("movies", F.floor(F.col("__s") / F.col("movies")).cast("int").alias("score_avg"),
                    F.floor(F.col("__t") / F.col("movies")).cast("int").alias("sentiment_avg")))


TOPIC_OF_DIMENSION = {"genre": "genre", "director": "director", "actor": "actors", "year": "years"}


def snapshots_from_totals(state: DataFrame, k: int = 10) -> DataFrame:
    """The five snapshots from (dimension, key, movies, total) rows, in one plan.

    Genre keeps every key; director, actor and year keep their top ``k`` by
    truncated mean, ties by key (years numerically).  ``row_number() <= k``
    per dimension runs as a partial group limit before the shuffle, so no
    task sorts a whole dimension.  All entries are then folded per topic by
    one aggregate.
    """
    from pyspark.sql import Window

    means = means_from_totals(state)
    topic = F.create_map(*[F.lit(x) for pair in TOPIC_OF_DIMENSION.items() for x in pair])[F.col("dimension")]
    genre = means.where(F.col("dimension") == "genre").select(topic.alias("topic"), "key", "avg_score")
    order = Window.partitionBy("dimension").orderBy(
        F.col("avg_score").desc(), F.when(F.col("dimension") == "year", F.col("key").cast("long")).asc_nulls_last(),
        F.col("key").asc())
    ranked = (means.where(F.col("dimension").isin("director", "actor", "year"))
              .withColumn("__rn", F.row_number().over(order))
              .where(F.col("__rn") <= k)
              .select(topic.alias("topic"), "key", "avg_score"))
    g = global_from_totals(state)
    score = g.select(F.lit("score").alias("topic"), F.inline(F.array(
        F.struct(F.lit("score").alias("key"), F.col("score_avg").alias("avg_score")),
        F.struct(F.lit("sentiment").alias("key"), F.col("sentiment_avg").alias("avg_score")))))
    entries = genre.unionByName(ranked).unionByName(score)
    return (entries.groupBy("topic")
            .agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct(F.col("key").cast("string").alias("k"), F.col("avg_score").cast("int").alias("v"))))))
                 .alias("snapshot")))


def latest_snapshots(history: DataFrame) -> DataFrame:
    """``topic, snapshot`` with the highest batch id per topic; snapshots of one batch are never merged."""
    return history.groupBy("topic").agg(F.max_by("snapshot", "batch_id").alias("snapshot"))


def chart_points(snapshots: DataFrame, limit: int = 200) -> DataFrame:
    """``chart, position, key, value`` points of the latest snapshots, at most ``limit`` per chart.

    Years order by year ascending, other charts by value descending then key.
    A chart holds one snapshot, so the window runs over one bounded object.
    """
    from pyspark.sql import Window

    points = decode_snapshots(snapshots)
    order = Window.partitionBy("topic").orderBy(
        F.when(F.col("topic") == "years", F.col("year")).asc_nulls_last(),
        F.when(F.col("topic") != "years", F.col("value")).desc_nulls_last(),
        F.col("key"))
    return (points.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= limit)
            .select(F.col("topic").alias("chart"), "position", "key", "value"))
