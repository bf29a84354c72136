"""Explicit schemas of the raw tables and of the movie records."""

from __future__ import annotations

from pyspark.sql import types as T

# One message of a topic (raw or save): a position in a partition and JSON text.
TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One fetch of a web page.
PAGE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

DUMP_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

CORPUS_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line", T.StringType()),
])

RAW_REVIEW = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("content", T.StringType()),
])

ENRICHED_REVIEW = T.StructType(RAW_REVIEW.fields + [T.StructField("sentiment", T.IntegerType())])

# The movie fields in the order the crawler writes them.
MOVIE_FIELDS = ["budget", "gross", "title", "genres", "score", "year", "director", "actors", "reviews"]

RAW_MOVIE = T.StructType([
    T.StructField("budget", T.LongType()),
    T.StructField("gross", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("score", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("director", T.StringType()),
    T.StructField("actors", T.ArrayType(T.StringType())),
    T.StructField("reviews", T.ArrayType(RAW_REVIEW)),
])

TABLE_SCHEMAS = {
    "raw_messages": TOPIC_SCHEMA,
    "save_messages": TOPIC_SCHEMA,
    "budget_pages": PAGE_SCHEMA,
    "film_pages": PAGE_SCHEMA,
    "dump_files": DUMP_FILE_SCHEMA,
    "corpus_files": CORPUS_FILE_SCHEMA,
    "archive_lines": ARCHIVE_LINE_SCHEMA,
}
