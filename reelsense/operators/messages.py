"""Topic messages: de-duplication, payload splitting and typed movie decoding.

A message is identified by ``(partition, offset)``; a row stored twice is the
same message.  Payloads are parsed once into a VARIANT, which keeps exact JSON
types, so validation and field extraction stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.functions import json_values as J

MESSAGE_KEY = ["partition", "offset"]

# The required movie fields in the order validation reports them.
DECODE_ORDER = ["budget", "gross", "title", "genres", "score", "year", "director", "actors", "reviews"]

ENRICHED_REVIEWS_TYPE = "array<struct<title:string,score:double,content:string,sentiment:int>>"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies of a row are equal by promise."""
    return messages.dropDuplicates(MESSAGE_KEY)


def _reviews_check(v: str) -> str:
    """Every element of ``reviews`` is an object with title string, score number, content string, sentiment 0/1."""
    element_ok = (
        "r -> coalesce(schema_of_variant(r) LIKE 'OBJECT%', false)"
        f" AND {J.is_string_sql(J.type_of('r', '$.title'))}"
        f" AND {J.is_number_sql(J.type_of('r', '$.score'))}"
        f" AND {J.is_string_sql(J.type_of('r', '$.content'))}"
        f" AND {J.is_integer_sql(J.type_of('r', '$.sentiment'))}"
        " AND coalesce(variant_get(r, '$.sentiment', 'bigint') IN (0, 1), false)"
    )
    t = J.type_of(v, "$.reviews")
    return f"({J.is_array_sql(t)} AND forall(variant_get({v}, '$.reviews', 'array<variant>'), {element_ok}))"


def field_checks(v: str) -> dict[str, str]:
    """SQL predicate per movie field of the enriched (save topic) format."""
    def t(path: str) -> str:
        return J.type_of(v, path)

    return {
        "budget": J.is_integer_sql(t("$.budget")),
        "gross": J.is_integer_sql(t("$.gross")),
        "title": J.is_string_sql(t("$.title")),
        "genres": J.is_string_array_sql(v, "$.genres"),
        "score": J.is_number_sql(t("$.score")),
        "year": f"({J.is_integer_sql(t('$.year'))} AND try_variant_get({v}, '$.year', 'int') IS NOT NULL)",
        "director": f"coalesce({t('$.director')} IN ('STRING', 'VOID'), true)",
        "actors": J.is_string_array_sql(v, "$.actors"),
        "reviews": _reviews_check(v),
    }


def decode_movies(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate enriched movie messages into typed rows.

    Returns the key columns in ``keep`` plus ``ok``, ``reason``, the typed
    movie fields (null unless ok) and ``score_exact``, the rating as the exact
    decimal written in the message.  ``reason`` is ``'null'`` for a null
    value, ``'json'`` when the value is not one parseable JSON object, else
    ``'field:<name>'`` for the first failing field.
    """
    v = "__v"
    parsed = messages.select(*keep, F.col(value_col).alias("__value"), J.parse(value_col).alias(v))
    checks = field_checks(v)
    reason = ("CASE WHEN __value IS NULL THEN 'null' "
              f"WHEN NOT {J.is_object_sql(J.type_of(v))} THEN 'json' "
              + " ".join(f"WHEN NOT ({checks[f]}) THEN 'field:{f}'" for f in DECODE_ORDER)
              + " END")
    with_reason = parsed.select(*keep, v, F.expr(reason).alias("reason"))
    ok = F.col("reason").isNull()

    def typed(path: str, sql_type: str) -> F.Column:
        return F.when(ok, F.expr(f"try_variant_get({v}, '{path}', '{sql_type}')"))

    record = F.struct(
        ok.alias("ok"),
        F.col("reason").alias("reason"),
        typed("$.budget", "bigint").alias("budget"),
        typed("$.gross", "bigint").alias("gross"),
        typed("$.title", "string").alias("title"),
        typed("$.genres", "array<string>").alias("genres"),
        typed("$.score", "double").alias("score"),
        typed("$.year", "int").alias("year"),
        typed("$.director", "string").alias("director"),
        typed("$.actors", "array<string>").alias("actors"),
        typed("$.reviews", ENRICHED_REVIEWS_TYPE).alias("reviews"),
        typed("$.score", "decimal(38,10)").alias("score_exact"),
    )
    # A one-element inline is a Generate: filters on ``ok`` stay above it, so
    # each message is parsed and validated once instead of once per use.
    return with_reason.select(*keep, F.inline(F.array(record)))


def normalize_payloads(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                       parsed_whole: int = J.LARGEST_VARIANT) -> DataFrame:
    """Split each message into movie objects, one row per object.

    An object gives item 0; an array gives one row per element that is an
    object, ``item`` being its index.  Null, blank, malformed and other JSON
    values give no rows.  ``movie_v`` is the object as a VARIANT.  An array of more than
    ``parsed_whole`` bytes is too large for one VARIANT: it is split into the texts of its elements
    first and each is parsed by itself.
    """
    v = J.parse("value")
    kind = F.expr("schema_of_variant(__v)")
    large = F.when(F.octet_length("value") > parsed_whole, J.split_array("value"))
    parsed = (messages.select(*keep, F.when(large.isNull(), v).alias("__v"), large.alias("__large"))
              .where("__v IS NOT NULL OR __large IS NOT NULL"))
    elements = F.when(kind.like("OBJECT%"), F.array(F.col("__v"))).when(
        kind.like("ARRAY%"), F.expr("variant_get(__v, '$', 'array<variant>')")).otherwise(F.col("__large"))
    exploded = parsed.select(*keep, F.posexplode(elements).alias("item", "movie_v"))
    return exploded.where(F.expr("coalesce(schema_of_variant(movie_v) LIKE 'OBJECT%', false)")) \
        .withColumn("item", F.col("item").cast("int"))


def payload_kind_sql_column(value_col: str = "value") -> F.Column:
    """``kind`` of a payload: null, blank, malformed, array, stub, object or other."""
    return F.expr(J.payload_kind_sql(value_col))


def payload_kinds(messages: DataFrame) -> DataFrame:
    """Adds ``kind``: null, blank, malformed, array, stub, object or other."""
    return messages.withColumn("kind", payload_kind_sql_column())


def raw_reviews(movies: DataFrame) -> DataFrame:
    """Review content of raw movie objects, one row per review, in array order.

    Keeps movies whose ``reviews`` member is a non-empty array; ``content`` is
    the element's content when it is a JSON string, else null.
    """
    arr = F.expr("variant_get(movie_v, '$.reviews', 'array<variant>')")
    has_reviews = F.expr("coalesce(schema_of_variant(variant_get(movie_v, '$.reviews')) LIKE 'ARRAY%', false)")
    return (movies.where(has_reviews)
            .select("partition", "offset", "item", F.posexplode(arr).alias("review_pos", "review_v"))
            .select("partition", "offset", "item",
                    F.col("review_pos").cast("int").alias("review_pos"),
                    F.expr("CASE WHEN schema_of_variant(variant_get(review_v, '$.content')) = 'STRING' "
                           "THEN variant_get(review_v, '$.content', 'string') END").alias("content")))


def rated_texts(movies: DataFrame) -> DataFrame:
    """``text, y``: each different review text of raw movies, labelled by its stars.

    7 or more is positive (1), 4 or less negative (0); reviews between or without a number are left out, as
    are texts rated both ways.
    """
    elements = F.expr("CASE WHEN schema_of_variant(variant_get(movie_v, '$.reviews')) LIKE 'ARRAY%' "
                      "THEN variant_get(movie_v, '$.reviews', 'array<variant>') END")
    stars = F.expr(f"CASE WHEN {J.is_number_sql(J.type_of('r', '$.score'))} THEN try_variant_get(r, '$.score', 'double') END")
    content = F.expr(f"CASE WHEN {J.is_string_sql(J.type_of('r', '$.content'))} THEN variant_get(r, '$.content', 'string') END")
    rated = (movies.select(F.explode(elements).alias("r")).select(content.alias("text"), stars.alias("stars"))
             .select("text", F.when(F.col("stars") >= 7, 1).when(F.col("stars") <= 4, 0).alias("y"))
             .where("text IS NOT NULL AND y IS NOT NULL"))
    return rated.groupBy("text").agg(F.min("y").alias("y"), F.max("y").alias("__most")).where("y = __most").drop("__most")
