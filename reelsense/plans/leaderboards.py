"""Leaderboard jobs over the save topic: decode, score, truncated means, top tens, snapshots.

The reference SQL constants state each result in DuckDB over the raw tables
registered as views under their names; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators.aggregates import all_dimension_means, dimension_means, global_means, truncated_mean_by_key
from reelsense.operators.ranking import rank_within_dimension, top_k
from reelsense.operators.snapshots import decode_snapshots, leaderboard_snapshots
from reelsense.plans.common import decoded_save_messages, scored_save_movies
from reelsense.session import materialize, new_run_dir
from reelsense.sinks import publish_by_topic, write_table

# --- jobs -------------------------------------------------------------------


def movie_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie rows for every distinct save message; invalid ones carry a reason.

    The decoded table is written once to the run folder, and its rejected
    rows are written beside it as the rejects table.
    """
    decoded = decoded_save_messages(spark, data_dir).select(
        "partition", "offset", "ok", "reason", "budget", "gross", "title", "genres", "score", "year",
        "director", "actors", "reviews")
    run = new_run_dir(spark, "movie_decode")
    write_table(decoded, run + "/decoded")
    result = spark.read.parquet(run + "/decoded")
    write_table(result.where(~F.col("ok")).select("partition", "offset", "reason"), run + "/rejects")
    return result


def movie_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-10 score of every valid save message from its share of positive reviews."""
    from reelsense.operators.scoring import score_movies
    from reelsense.sources import topic_messages
    from reelsense.operators.messages import decode_movies, distinct_messages
    rows = topic_messages(spark, data_dir, "save").select("partition", "offset", "value")
    decoded = decode_movies(rows, keep=("partition", "offset")).where(F.col("ok"))
    scored = score_movies(decoded).select("partition", "offset", "title", F.col("reviews_count").alias("reviews"),
                                          "positives", "sentiment_score")
    return distinct_messages(scored)


def genre_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean movie score of every genre; a genre listed twice counts twice."""
    return dimension_means(scored_save_movies(spark, data_dir), "genre")


def director_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean movie score per director; '' is a director, null is not."""
    return dimension_means(scored_save_movies(spark, data_dir), "director")


def actor_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean movie score per actor."""
    return dimension_means(scored_save_movies(spark, data_dir), "actor")


def year_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean movie score per release year, leaving out the unknown year 0."""
    return dimension_means(scored_save_movies(spark, data_dir), "year").withColumnRenamed("key", "year")


def score_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global truncated means of site rating and sentiment score over the same movies."""
    return global_means(scored_save_movies(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten directors with the best truncated mean, ties by name."""
    return top_k(dimension_means(scored_save_movies(spark, data_dir), "director"), 10) \
        .select("rank", "key", "avg_score", "movies")


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten actors with the best truncated mean, ties by name."""
    return top_k(dimension_means(scored_save_movies(spark, data_dir), "actor"), 10) \
        .select("rank", "key", "avg_score", "movies")


def top_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-scoring release years (not the latest ten)."""
    means = dimension_means(scored_save_movies(spark, data_dir), "year")
    return top_k(means, 10).select("rank", F.col("key").alias("year"), "avg_score", "movies")


def sentiment_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four keyed means from one aggregate, numbered within each dimension."""
    means = materialize(all_dimension_means(scored_save_movies(spark, data_dir)))
    return rank_within_dimension(means).select("dimension", "key", "movies", "total", "avg_score", "rank")


def save_topic_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dashboard snapshots, published to one folder per topic."""
    snapshots = leaderboard_snapshots(scored_save_movies(spark, data_dir))
    run = new_run_dir(spark, "save_topic_leaderboards")
    publish_by_topic(snapshots, run + "/topics")
    return spark.read.schema("value string, topic string").text(run + "/topics").select(F.col("topic"), F.col("value").alias("snapshot"))


def snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published snapshots read back as (topic, key, value, year) rows, as the dashboard reads them."""
    snapshots = leaderboard_snapshots(scored_save_movies(spark, data_dir))
    return decode_snapshots(snapshots)


def genre_year_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean score per (genre, year) for known years."""
    movies = scored_save_movies(spark, data_dir).where(F.col("year") > 0)
    pairs = movies.select(F.explode("genres").alias("genre"), "year", F.col("sentiment_score").alias("score"))
    return truncated_mean_by_key(pairs, keys=("genre", "year"))


def director_year_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean score per (director, year) for known years, to follow how a director is received over time.

    Directors as in ``director_sentiment`` ('' counts, null does not); years as in ``year_sentiment``.
    """
    movies = scored_save_movies(spark, data_dir).where((F.col("year") > 0) & F.col("director").isNotNull())
    pairs = movies.select("director", "year", F.col("sentiment_score").alias("score"))
    return truncated_mean_by_key(pairs, keys=("director", "year"))


def genre_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget and gross totals per genre beside the genre's truncated mean score."""
    movies = scored_save_movies(spark, data_dir)
    pairs = movies.select(F.explode("genres").alias("genre"), "budget", "gross", "sentiment_score")
    return (pairs.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.sum(F.col("budget").cast("decimal(38,0)")).cast("decimal(38,0)").alias("budget_total"),
                 F.sum(F.col("gross").cast("decimal(38,0)")).cast("decimal(38,0)").alias("gross_total"),
                 F.sum("sentiment_score").alias("__total"))
            .select("genre", "movies", "budget_total", "gross_total",
                    F.floor(F.col("__total") / F.col("movies")).cast("int").alias("avg_score")))


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct actor names (1% relative standard deviation)."""
    movies = scored_save_movies(spark, data_dir)
    return (movies.select(F.explode("actors").alias("actor"))
            .agg(F.approx_count_distinct("actor", rsd=0.01).cast("long").alias("distinct_actors")))


def genre_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of movie scores per genre (Greenwald-Khanna sketches)."""
    movies = scored_save_movies(spark, data_dir)
    pairs = movies.select(F.explode("genres").alias("genre"), F.col("sentiment_score").alias("score"))
    q = F.percentile_approx("score", [0.5, 0.9], 10000)
    return (pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"), q.alias("__q"))
            .select("genre", "movies", F.col("__q")[0].cast("long").alias("p50"),
                    F.col("__q")[1].cast("long").alias("p90")))


def actor_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Actors named in at least ``share`` of all actor entries, with their approximate counts.

    Each task keeps a sketch of at most ``tracked`` actors, and sketches merge, so memory does
    not grow with the number of actors.  With the defaults counts are off by under 0.05% of
    all entries; an actor with less than half the share never appears.
    """
    entries = scored_save_movies(spark, data_dir, ["actors"]).select(F.explode("actors").alias("actor"))
    at_most = int(2 / share)  # no more actors can have half the share
    sketch = entries.agg(F.count(F.lit(1)).alias("total"),
                         F.expr(f"approx_top_k(actor, {at_most}, {tracked})").alias("top"))
    return (sketch.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * F.lit(0.75 * share))
            .select(F.col("item").alias("actor"), "count"))


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles published in more than one valid save message, with the first and last producer time."""
    decoded = decoded_save_messages(spark, data_dir, ["ok", "title"]).where(F.col("ok"))
    return (decoded.groupBy("title")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("messages") >= 2))


def review_rating_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews labelled positive per whole-star review rating, over valid save messages.

    A calibration view of the labels: ratings are the reviewers' own stars
    (``8/10`` is 8), bucketed down to whole stars; every message counts.
    """
    decoded = decoded_save_messages(spark, data_dir, ["ok", "reviews"]).where(F.col("ok"))
    reviews = decoded.select(F.explode("reviews").alias("r"))
    return (reviews.groupBy(F.floor(F.col("r.score")).cast("int").alias("rating"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.sum((F.col("r.sentiment") == 1).cast("long")).alias("positives"))
            .withColumn("positive_share", F.round(F.col("positives") / F.col("reviews"), 6)))


# --- reference SQL (DuckDB) ---------------------------------------------------

# Distinct save messages keyed by (partition, offset).
SAVE_MESSAGES_SQL = """
msg AS (
    SELECT partition, "offset", min(ts) AS ts, any_value(value) AS value
    FROM save_messages GROUP BY partition, "offset"
),
"""

# Validation reason of every message of ``msg`` and the scored valid movies, then every result over them.
MOVIES_FROM_MESSAGES_SQL = """
chk AS (
    SELECT partition, "offset", ts, value,
        CASE
        WHEN value IS NULL THEN 'null'
        WHEN NOT coalesce(json_valid(value), false) THEN 'json'
        WHEN json_type(value) <> 'OBJECT' THEN 'json'
        WHEN coalesce(json_type(value, '$.budget') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'field:budget'
        WHEN coalesce(json_type(value, '$.gross') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'field:gross'
        WHEN coalesce(json_type(value, '$.title') <> 'VARCHAR', true) THEN 'field:title'
        WHEN NOT (coalesce(json_type(value, '$.genres') = 'ARRAY', false)
                  AND coalesce(list_bool_and(list_transform(json_type(value, '$.genres[*]'),
                                                             lambda t: coalesce(t = 'VARCHAR', false))), true))
            THEN 'field:genres'
        WHEN coalesce(json_type(value, '$.score') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'field:score'
        WHEN coalesce(json_type(value, '$.year') NOT IN ('BIGINT', 'UBIGINT'), true)
             OR TRY_CAST(json_extract_string(value, '$.year') AS INTEGER) IS NULL THEN 'field:year'
        WHEN coalesce(json_type(value, '$.director') NOT IN ('VARCHAR', 'NULL'), false) THEN 'field:director'
        WHEN NOT (coalesce(json_type(value, '$.actors') = 'ARRAY', false)
                  AND coalesce(list_bool_and(list_transform(json_type(value, '$.actors[*]'),
                                                             lambda t: coalesce(t = 'VARCHAR', false))), true))
            THEN 'field:actors'
        WHEN NOT (coalesce(json_type(value, '$.reviews') = 'ARRAY', false)
                  AND coalesce(list_bool_and(list_transform(json_extract(value, '$.reviews[*]'), lambda r: coalesce(
                        json_type(r) = 'OBJECT'
                        AND json_type(r, '$.title') = 'VARCHAR'
                        AND json_type(r, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        AND json_type(r, '$.content') = 'VARCHAR'
                        AND json_type(r, '$.sentiment') IN ('BIGINT', 'UBIGINT')
                        AND json_extract_string(r, '$.sentiment') IN ('0', '1'), false))), true))
            THEN 'field:reviews'
        END AS reason
    FROM msg
),
ok AS (
    SELECT partition, "offset", ts, value,
        json_extract_string(value, '$.title') AS title,
        json_extract_string(value, '$.genres[*]') AS genres,
        json_extract_string(value, '$.actors[*]') AS actors,
        json_extract_string(value, '$.director') AS director,
        CAST(json_extract_string(value, '$.year') AS INTEGER) AS year,
        CAST(json_extract(value, '$.budget') AS BIGINT) AS budget,
        CAST(json_extract(value, '$.gross') AS BIGINT) AS gross,
        CAST(json_extract_string(value, '$.score') AS DECIMAL(28, 10)) AS score_exact,
        CAST(json_array_length(value, '$.reviews') AS BIGINT) AS reviews,
        CAST(len(list_filter(json_extract_string(value, '$.reviews[*].sentiment'), lambda s: s = '1')) AS BIGINT)
            AS positives
    FROM chk WHERE reason IS NULL
),
scored AS (
    SELECT *, CASE WHEN reviews > 0 THEN (10 * positives) // reviews END AS sentiment_score FROM ok
),
movies AS (SELECT * FROM scored WHERE sentiment_score IS NOT NULL),
genre_means AS (
    SELECT g AS key, count(*) AS movies, CAST(sum(sentiment_score) AS BIGINT) AS total,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS avg_score
    FROM movies, unnest(genres) AS u(g) GROUP BY g
),
director_means AS (
    SELECT director AS key, count(*) AS movies, CAST(sum(sentiment_score) AS BIGINT) AS total,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS avg_score
    FROM movies WHERE director IS NOT NULL GROUP BY director
),
actor_means AS (
    SELECT a AS key, count(*) AS movies, CAST(sum(sentiment_score) AS BIGINT) AS total,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS avg_score
    FROM movies, unnest(actors) AS u(a) GROUP BY a
),
year_means AS (
    SELECT year, count(*) AS movies, CAST(sum(sentiment_score) AS BIGINT) AS total,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS avg_score
    FROM movies WHERE year > 0 GROUP BY year
),
global_means AS (
    SELECT count(*) AS movies, CAST(floor(sum(score_exact) / count(*)) AS INTEGER) AS score_avg,
           CAST(sum(sentiment_score) // count(*) AS INTEGER) AS sentiment_avg
    FROM movies HAVING count(*) > 0
),
leaderboards AS (
    SELECT 'genre' AS topic, '{' || string_agg(to_json(key) || ':' || avg_score, ',' ORDER BY key) || '}' AS snapshot FROM genre_means
        HAVING count(*) > 0
    UNION ALL
    SELECT 'director', '{' || string_agg(to_json(key) || ':' || avg_score, ',' ORDER BY key) || '}' FROM
        (SELECT * FROM director_means ORDER BY avg_score DESC, key LIMIT 10) HAVING count(*) > 0
    UNION ALL
    SELECT 'actors', '{' || string_agg(to_json(key) || ':' || avg_score, ',' ORDER BY key) || '}' FROM
        (SELECT * FROM actor_means ORDER BY avg_score DESC, key LIMIT 10) HAVING count(*) > 0
    UNION ALL
    SELECT 'years', '{' || string_agg(to_json(CAST(year AS VARCHAR)) || ':' || avg_score, ',' ORDER BY CAST(year AS VARCHAR)) || '}' FROM
        (SELECT * FROM year_means ORDER BY avg_score DESC, year LIMIT 10) HAVING count(*) > 0
    UNION ALL
    SELECT 'score', '{"score":' || score_avg || ',"sentiment":' || sentiment_avg || '}' FROM global_means
)
"""

SCORED_SAVE_MOVIES_SQL = SAVE_MESSAGES_SQL + MOVIES_FROM_MESSAGES_SQL

MOVIE_SENTIMENT_SCORE_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT partition, "offset", title, reviews, positives, CAST(sentiment_score AS BIGINT) AS sentiment_score
FROM scored
"""

GENRE_SENTIMENT_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + "SELECT * FROM genre_means"
DIRECTOR_SENTIMENT_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + "SELECT * FROM director_means"
ACTOR_SENTIMENT_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + "SELECT * FROM actor_means"
YEAR_SENTIMENT_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + "SELECT * FROM year_means"
SCORE_VS_SENTIMENT_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + "SELECT * FROM global_means"

TOP_DIRECTORS_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, key) AS INTEGER) AS rank, key, avg_score, movies
FROM director_means ORDER BY avg_score DESC, key LIMIT 10
"""

TOP_ACTORS_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, key) AS INTEGER) AS rank, key, avg_score, movies
FROM actor_means ORDER BY avg_score DESC, key LIMIT 10
"""

TOP_YEARS_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, year) AS INTEGER) AS rank, year, avg_score, movies
FROM year_means ORDER BY avg_score DESC, year LIMIT 10
"""

SENTIMENT_BY_DIMENSION_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """,
dims AS (
    SELECT 'genre' AS dimension, key, movies, total, avg_score, NULL AS num FROM genre_means
    UNION ALL SELECT 'director', key, movies, total, avg_score, NULL FROM director_means
    UNION ALL SELECT 'actor', key, movies, total, avg_score, NULL FROM actor_means
    UNION ALL SELECT 'year', CAST(year AS VARCHAR), movies, total, avg_score, year FROM year_means
)
SELECT dimension, key, movies, total, avg_score,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY avg_score DESC, num, key) AS INTEGER) AS rank
FROM dims
"""

SAVE_TOPIC_LEADERBOARDS_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + "SELECT topic, CAST(snapshot AS VARCHAR) AS snapshot FROM leaderboards"

SNAPSHOT_DECODE_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT topic, e.key AS key, CAST(e.value AS INTEGER) AS value,
       CASE WHEN topic = 'years' THEN TRY_CAST(e.key AS INTEGER) END AS year
FROM leaderboards, LATERAL (SELECT unnest(json_keys(snapshot)) AS key) k,
     LATERAL (SELECT k.key, json_extract(snapshot, '$."' || replace(k.key, '"', '\\"') || '"') AS value) e
"""

GENRE_YEAR_SENTIMENT_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT g AS genre, year, count(*) AS movies, CAST(sum(sentiment_score) AS BIGINT) AS total,
       CAST(sum(sentiment_score) // count(*) AS INTEGER) AS avg_score
FROM movies, unnest(genres) AS u(g) WHERE year > 0 GROUP BY g, year
"""

DIRECTOR_YEAR_SENTIMENT_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT director, year, count(*) AS movies, CAST(sum(sentiment_score) AS BIGINT) AS total,
       CAST(sum(sentiment_score) // count(*) AS INTEGER) AS avg_score
FROM movies WHERE year > 0 AND director IS NOT NULL GROUP BY director, year
"""

GENRE_BOX_OFFICE_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT g AS genre, count(*) AS movies, CAST(sum(budget) AS DECIMAL(38, 0)) AS budget_total,
       CAST(sum(gross) AS DECIMAL(38, 0)) AS gross_total,
       CAST(sum(sentiment_score) // count(*) AS INTEGER) AS avg_score
FROM movies, unnest(genres) AS u(g) GROUP BY g
"""

REPEATED_TITLES_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT title, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM ok GROUP BY title HAVING count(*) >= 2
"""

MOVIE_DECODE_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """
SELECT c.partition, c."offset", c.reason IS NULL AS ok, c.reason,
    o.budget, o.gross, o.title, o.genres,
    CASE WHEN c.reason IS NULL THEN CAST(json_extract(c.value, '$.score') AS DOUBLE) END AS score,
    o.year, o.director, o.actors,
    CASE WHEN c.reason IS NULL THEN json_transform(json_extract(c.value, '$.reviews'),
        '[{"title": "VARCHAR", "score": "DOUBLE", "content": "VARCHAR", "sentiment": "INTEGER"}]') END AS reviews
FROM chk c LEFT JOIN ok o ON c.partition = o.partition AND c."offset" = o."offset"
"""

REVIEW_RATING_SENTIMENT_SQL = "WITH " + SCORED_SAVE_MOVIES_SQL + """,
revs AS (
    SELECT unnest(json_extract(value, '$.reviews[*]')) AS r FROM ok
)
SELECT CAST(floor(CAST(json_extract(r, '$.score') AS DOUBLE)) AS INTEGER) AS rating, count(*) AS reviews,
       CAST(sum(CASE WHEN json_extract_string(r, '$.sentiment') = '1' THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       round(sum(CASE WHEN json_extract_string(r, '$.sentiment') = '1' THEN 1 ELSE 0 END) / count(*), 6)
           AS positive_share
FROM revs GROUP BY 1
"""
