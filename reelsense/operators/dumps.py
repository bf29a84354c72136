"""Saved crawl dumps: files holding one JSON object from title id to movie.

Splitting a file into its members keeps their file order and resolves a
repeated member name to the later member at the later position, which a
map or VARIANT parse cannot express; that split runs per Arrow batch of
files in Python's json module.  Typing the members stays in Spark.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsense.functions import json_values as J
from reelsense.functions.tasks import ship_with_tasks

MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("member", T.StringType()),
])


class _Members(list):
    """The (name, value) pairs of one JSON object, in file order."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def split_members(content: str | None) -> tuple[str | None, list[tuple[int, str, str]]]:
    """``(error, members)`` of one file: members as (position, key, JSON text), later duplicates winning.

    The texts are ASCII, so an escaped half of a surrogate pair stays as it is; in a key, which is
    no JSON text, it becomes a question mark.
    """
    if content is None:
        return "null", []
    try:
        pairs = json.loads(content, object_pairs_hook=_Members, parse_constant=_refuse)
    except ValueError:
        return "json", []
    if not isinstance(pairs, _Members):
        return "not_object", []
    last = {k: i for i, (k, _) in enumerate(pairs)}
    members = [(i, k.encode("utf-8", "replace").decode(), json.dumps(_rebuild(v))) for i, (k, v) in enumerate(pairs) if last[k] == i]
    return None, members


def _rebuild(value):
    """Turn the pair lists produced while parsing back into dicts (later duplicates win)."""
    if isinstance(value, _Members):
        return {k: _rebuild(v) for k, v in value}
    if isinstance(value, list):
        return [_rebuild(v) for v in value]
    return value


def _member_batches(batches):
    schema = pa.schema([("path", pa.string()), ("error", pa.string()), ("pos", pa.int32()),
                        ("key", pa.string()), ("member", pa.string())])
    for batch in batches:
        out = {"path": [], "error": [], "pos": [], "key": [], "member": []}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            error, members = split_members(content)
            if error is not None:
                rows = [(error, None, None, None)]
            else:
                rows = [(None, pos, key, text) for pos, key, text in members]
            for err, pos, key, text in rows:
                out["path"].append(path)
                out["error"].append(err)
                out["pos"].append(pos)
                out["key"].append(key)
                out["member"].append(text)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def dump_members(files: DataFrame) -> DataFrame:
    """``path, error, pos, key, member``: one row per kept member, or one row with ``error`` per bad file."""
    return files.select("path", "content").mapInArrow(_member_batches, MEMBER_SCHEMA)


def typed_movie(member_col: str = "member") -> list:
    """Movie columns of a member's JSON text; absent or mistyped fields are null."""
    v = f"try_parse_json({member_col})"

    def field(path: str, check: str, sql_type: str) -> F.Column:
        return F.expr(f"CASE WHEN {check} THEN variant_get({v}, '{path}', '{sql_type}') END")

    def t(path: str) -> str:
        return J.type_of(v, path)

    review = ("transform(variant_get({v}, '$.reviews', 'array<variant>'), r -> CASE WHEN "
              "coalesce(schema_of_variant(r) LIKE 'OBJECT%', false) THEN named_struct("
              "'title', CASE WHEN {ts} THEN variant_get(r, '$.title', 'string') END, "
              "'score', CASE WHEN {sn} THEN variant_get(r, '$.score', 'double') END, "
              "'content', CASE WHEN {cs} THEN variant_get(r, '$.content', 'string') END) END)").format(
        v=v, ts=J.is_string_sql(J.type_of("r", "$.title")), sn=J.is_number_sql(J.type_of("r", "$.score")),
        cs=J.is_string_sql(J.type_of("r", "$.content")))
    return [
        field("$.budget", J.is_integer_sql(t("$.budget")), "bigint").alias("budget"),
        field("$.gross", J.is_integer_sql(t("$.gross")), "bigint").alias("gross"),
        field("$.title", J.is_string_sql(t("$.title")), "string").alias("title"),
        field("$.genres", J.is_string_array_sql(v, "$.genres"), "array<string>").alias("genres"),
        field("$.score", J.is_number_sql(t("$.score")), "double").alias("score"),
        F.expr(f"CASE WHEN {J.is_integer_sql(t('$.year'))} THEN try_variant_get({v}, '$.year', 'int') END").alias("year"),
        field("$.director", J.is_string_sql(t("$.director")), "string").alias("director"),
        field("$.actors", J.is_string_array_sql(v, "$.actors"), "array<string>").alias("actors"),
        F.expr(f"CASE WHEN {J.is_array_sql(t('$.reviews'))} THEN {review} END").alias("reviews"),
    ]


ship_with_tasks(__name__)
