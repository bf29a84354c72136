"""Repair of save-topic messages that one bad field makes invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsense.functions import json_values as J
from reelsense.operators.messages import MESSAGE_KEY, distinct_messages, field_checks

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"
UNREPAIRABLE = ("budget", "gross")  # fields without a default


def _number_in_string(path: str, sql_type: str) -> str:
    """SQL giving the number that a JSON string holds, null unless its text is a number of the wanted type."""
    text = f"CASE WHEN {J.is_string_sql(J.type_of('v', path))} THEN variant_get(v, '{path}', 'string') END"
    number = f"try_parse_json(CASE WHEN ({text}) RLIKE '{JSON_NUMBER}' THEN {text} END)"
    fits = J.is_integer_sql(J.type_of(number)) if sql_type == "int" else J.is_number_sql(J.type_of(number))
    return f"CASE WHEN {fits} THEN try_variant_get({number}, '$', '{sql_type}') END"


def _repaired(field: str, sql_type: str, default: str) -> str:
    """SQL giving a field as it is if valid, else the number in its text, else the crawler's default."""
    rescued = _number_in_string(f"$.{field}", sql_type) if field in ("score", "year") else "NULL"
    return (f"CASE WHEN valid.{field} THEN try_variant_get(v, '$.{field}', '{sql_type}') "
            f"ELSE coalesce({rescued}, {default}) END")


def _whole_reviews() -> str:
    """SQL giving the reviews with title, score and content, in order; ``sentiment`` is null unless 0 or 1."""
    def is_(kind, member: str) -> str:
        return kind(J.type_of("r", f"$.{member}"))

    whole = " AND ".join([J.is_object_sql(J.type_of("r")), is_(J.is_string_sql, "title"), is_(J.is_number_sql, "score"),
                          is_(J.is_string_sql, "content")])
    label = (f"CASE WHEN {is_(J.is_integer_sql, 'sentiment')} AND try_variant_get(r, '$.sentiment', 'bigint') IN (0, 1) "
             "THEN variant_get(r, '$.sentiment', 'int') END")
    review = ("named_struct('title', variant_get(r, '$.title', 'string'), 'score', variant_get(r, '$.score', 'double'), "
              f"'content', variant_get(r, '$.content', 'string'), 'sentiment', {label})")
    return f"transform(filter(try_variant_get(v, '$.reviews', 'array<variant>'), r -> {whole}), r -> {review})"


def repair_movies(messages: DataFrame) -> DataFrame:
    """The movie fields of every invalid message that is one JSON object, repaired where possible.

    Valid fields stay.  Others get the number that their text holds or the crawler's default.
    Without a valid budget, gross or list of reviews ``repaired`` is false and the fields are
    null.  Reviews may still lack a ``sentiment``.
    """
    checks = F.struct(*[F.expr(check).alias(field) for field, check in field_checks("v").items()])
    parsed = (messages.select(*MESSAGE_KEY, J.parse("value").alias("v")).where(J.is_object_sql(J.type_of("v")))
              .select(*MESSAGE_KEY, "v", F.inline(F.array(F.struct(checks.alias("valid"))))))
    invalid = parsed.where("NOT (" + " AND ".join(f"valid.{field}" for field in field_checks("v")) + ")")
    possible = " AND ".join([*[f"valid.{f}" for f in UNREPAIRABLE], J.is_array_sql(J.type_of("v", "$.reviews"))])
    fields = {
        **{field: f"try_variant_get(v, '$.{field}', 'bigint')" for field in UNREPAIRABLE},
        "title": _repaired("title", "string", "''"),
        "genres": _repaired("genres", "array<string>", "array()"),
        "score": _repaired("score", "double", "0.0D"),
        "year": _repaired("year", "int", "0"),
        "director": _repaired("director", "string", "''"),
        "actors": _repaired("actors", "array<string>", "array()"),
        "reviews": _whole_reviews(),
    }
    return distinct_messages(
        invalid.withColumn("repaired", F.expr(possible))
        .select(*MESSAGE_KEY, "repaired", *[F.expr(f"CASE WHEN repaired THEN {sql} END").alias(field)
                                            for field, sql in fields.items()]))
