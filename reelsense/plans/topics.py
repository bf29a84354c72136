"""Jobs that profile the raw and save topics and split raw payloads into movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.operators import topic_health as H
from reelsense.operators.messages import distinct_messages, normalize_payloads, payload_kinds, raw_reviews
from reelsense.sources import topic_messages


def _both_topics(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    raw = H.with_topic(topic_messages(spark, data_dir, "raw").select(*columns), "raw")
    save = H.with_topic(topic_messages(spark, data_dir, "save").select(*columns), "save")
    return raw.unionByName(save)


def raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie objects of distinct raw messages as VARIANT, keyed by (partition, offset, item)."""
    messages = distinct_messages(topic_messages(spark, data_dir, "raw").select("partition", "offset", "value"))
    return normalize_payloads(messages)


def payload_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie object of every raw message; one object or an array of them per message."""
    return raw_movies(spark, data_dir).select("partition", "offset", "item",
                                              F.to_json("movie_v").alias("movie"))


def review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review bodies of raw movies with a non-empty review list, in array order."""
    return raw_reviews(raw_movies(spark, data_dir))


def message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload kinds per topic: distinct messages and stored rows of each kind."""
    rows = payload_kinds(_both_topics(spark, data_dir, ["partition", "offset", "value"]))
    return H.kind_counts(rows).select("topic", "kind", "messages", "rows")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, partition, offset) stored more than once, and whether the copies agree."""
    return H.duplicate_deliveries(_both_topics(spark, data_dir, ["partition", "offset", "ts", "key", "value"]))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages produced earlier than a message before them in the same partition."""
    rows = _both_topics(spark, data_dir, ["partition", "offset", "ts"])
    return H.late_messages(rows.dropDuplicates(["topic", "partition", "offset"]))


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, gaps and time range of each topic partition."""
    rows = _both_topics(spark, data_dir, ["partition", "offset", "ts"])
    return H.partition_summary(rows.dropDuplicates(["topic", "partition", "offset"]))


# --- reference SQL (DuckDB) ---------------------------------------------------

# Every row of both topics with its topic name.
BOTH_TOPICS_SQL = """
rows_ AS (
    SELECT 'raw' AS topic, * FROM raw_messages
    UNION ALL SELECT 'save' AS topic, * FROM save_messages
),
msgs AS (
    SELECT topic, partition, "offset", min(ts) AS ts FROM rows_ GROUP BY topic, partition, "offset"
)
"""

MESSAGE_KINDS_SQL = "WITH " + BOTH_TOPICS_SQL + r""",
kinds AS (
    SELECT topic, partition, "offset",
        CASE
        WHEN value IS NULL THEN 'null'
        WHEN regexp_matches(value, '^[ \t\n\r\f\v]*$') THEN 'blank'
        WHEN NOT json_valid(value) THEN 'malformed'
        WHEN json_type(value) = 'ARRAY' THEN 'array'
        WHEN json_type(value) = 'OBJECT' AND list_sort(json_keys(value)) = ['budget', 'gross'] THEN 'stub'
        WHEN json_type(value) = 'OBJECT' THEN 'object'
        ELSE 'other' END AS kind
    FROM rows_
)
SELECT topic, kind, count(DISTINCT (partition, "offset")) AS messages, count(*) AS rows
FROM kinds GROUP BY topic, kind
"""

DUPLICATE_DELIVERIES_SQL = "WITH " + BOTH_TOPICS_SQL + """
SELECT topic, partition, "offset", count(*) AS copies,
       count(DISTINCT (ts, key, value)) = 1 AS identical
FROM rows_ GROUP BY topic, partition, "offset" HAVING count(*) >= 2
"""

LATE_MESSAGES_SQL = "WITH " + BOTH_TOPICS_SQL + """,
prior AS (
    SELECT *, max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM msgs
)
SELECT topic, partition, "offset", ts, epoch_us(prior_max) - epoch_us(ts) AS lateness_us
FROM prior WHERE ts < prior_max
"""

PARTITION_SUMMARY_SQL = "WITH " + BOTH_TOPICS_SQL + """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS missing, min(ts) AS first_ts, max(ts) AS last_ts
FROM msgs GROUP BY topic, partition
"""

# Movie objects of distinct raw messages: a lone object is item 0, array elements keep their index.
RAW_ITEMS_SQL = """
msg AS (
    SELECT partition, "offset", any_value(value) AS value FROM raw_messages GROUP BY partition, "offset"
),
items AS (
    SELECT partition, "offset", 0 AS item, json(value) AS movie FROM msg
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    UNION ALL
    SELECT partition, "offset", CAST(i - 1 AS INTEGER) AS item, json_extract(value, '$[' || (i - 1) || ']') AS movie
    FROM (SELECT *, unnest(range(1, CAST(json_array_length(value) AS BIGINT) + 1)) AS i FROM msg
          WHERE json_valid(value) AND json_type(value) = 'ARRAY')
    WHERE json_type(json_extract(value, '$[' || (i - 1) || ']')) = 'OBJECT'
)
"""

PAYLOAD_NORMALIZE_SQL = "WITH " + RAW_ITEMS_SQL + """
SELECT partition, "offset", CAST(item AS INTEGER) AS item, CAST(movie AS VARCHAR) AS movie FROM items
"""

REVIEW_TEXTS_SQL = "WITH " + RAW_ITEMS_SQL + """,
with_reviews AS (
    SELECT * FROM items WHERE coalesce(json_type(movie, '$.reviews') = 'ARRAY', false)
)
SELECT partition, "offset", CAST(item AS INTEGER) AS item, CAST(p - 1 AS INTEGER) AS review_pos,
       CASE WHEN json_type(movie, '$.reviews[' || (p - 1) || '].content') = 'VARCHAR'
            THEN json_extract_string(movie, '$.reviews[' || (p - 1) || '].content') END AS content
FROM (SELECT *, unnest(range(1, CAST(json_array_length(movie, '$.reviews') AS BIGINT) + 1)) AS p FROM with_reviews)
"""
