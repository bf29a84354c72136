"""Exact JSON typing with Spark's VARIANT.

``try_parse_json`` keeps the JSON type of every value, so a number written as
a string (``"5"``) is told apart from the number 5, which ``from_json`` would
coerce.  These helpers build SQL expressions over a variant column.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
LARGEST_VARIANT = 100_000_000  # bytes of text; Spark gives up on VARIANT values above 128 MiB



def parse_sql(col: str) -> str:
    """SQL giving the variant of a text that is exactly one JSON value; NULL for any other text.

    The parser stops after the first value, so the text is parsed as the first
    element of an array with an end mark behind it: text after the value then
    either breaks the array or moves the mark.  The mark is the digest of the text, which the
    text cannot contain.  Of members with the same name in one object the last counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (f"""transform(array(try_parse_json(concat('[', {col}, ',"', md5({col}), '"]'))), p -> CASE """
            f"WHEN try_variant_get(p, '$[1]', 'string') = md5({col}) AND variant_get(p, '$[2]') IS NULL "
            "THEN variant_get(p, '$[0]') END)[0]")


def parse(col: str) -> Column:
    """Variant of a JSON text column; null for null, blank or malformed text."""
    return F.expr(parse_sql(col))


def split_array(col: str) -> Column:
    """The elements of a text that is one JSON array, each parsed by itself; null for any other text."""
    whole = F.col(col).rlike(r"^\s*\[") & F.substring(F.rtrim(F.col(col)), -1, 1).eqNullSafe("]")
    return F.when(whole, F.transform(F.from_json(col, "array<string>"), lambda element: F.try_parse_json(element)))


def type_of(variant_sql: str, path: str = "$") -> str:
    """SQL giving the JSON type name at ``path``; NULL when the member is absent."""
    if path == "$":
        return f"schema_of_variant({variant_sql})"
    return f"schema_of_variant(variant_get({variant_sql}, '{path}'))"


def is_integer_sql(type_sql: str) -> str:
    names = ", ".join(f"'{t}'" for t in INTEGER_TYPES)
    return f"coalesce({type_sql} IN ({names}), false)"


def is_number_sql(type_sql: str) -> str:
    return (f"coalesce({type_sql} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"
            f" OR {type_sql} LIKE 'DECIMAL%', false)")


def is_string_sql(type_sql: str) -> str:
    return f"coalesce({type_sql} = 'STRING', false)"


def is_object_sql(type_sql: str) -> str:
    return f"coalesce({type_sql} LIKE 'OBJECT%', false)"


def is_array_sql(type_sql: str) -> str:
    return f"coalesce({type_sql} LIKE 'ARRAY%', false)"


def is_string_array_sql(variant_sql: str, path: str) -> str:
    """An array whose every element is a JSON string (a null element fails).

    The merged element type of the array is STRING (or VOID when empty or
    all null), and casting it to ARRAY<STRING> leaves no null element.
    """
    t = type_of(variant_sql, path)
    typed = f"variant_get({variant_sql}, '{path}', 'array<string>')"
    return (f"(coalesce({t} IN ('ARRAY<STRING>', 'ARRAY<VOID>'), false)"
            f" AND size(array_compact({typed})) = size({typed}))")


def payload_kind_sql(value_col: str = "value") -> str:
    """First payload kind that applies: null, blank, malformed, array, stub, object, other."""
    v = parse_sql(value_col)
    t = f"schema_of_variant({v})"
    keys = f"json_object_keys({value_col})"
    return f"""CASE
        WHEN {value_col} IS NULL THEN 'null'
        WHEN {value_col} RLIKE '^(?U)\\\\s*$' THEN 'blank'
        WHEN {v} IS NULL THEN 'malformed'
        WHEN {t} LIKE 'ARRAY%' THEN 'array'
        WHEN {t} LIKE 'OBJECT%' THEN
            CASE WHEN array_sort(array_distinct({keys})) = array('budget', 'gross')
                      AND size({keys}) = 2 THEN 'stub' ELSE 'object' END
        ELSE 'other' END"""
