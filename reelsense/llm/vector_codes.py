"""Vectors compressed to a few bytes by product quantisation.

A vector is cut into equal parts and each part is replaced by the number of the
nearest of 256 codebook entries.  The codebooks are learnt in rounds: all parts go to
their nearest entries, which then move to the mean of their parts.

The vectors are read once and stored as metric trees of some thousand parts each
(``metric_tree``).  A round sends the codebooks, whose size depends on the vectors'
width alone, to all tasks and brings back one sum for each entry.  Trees are written to the
shared folder, so a lost executor costs the tasks it was running.

Defined results: vectors that are null or hold null or non-finite components are left
out, and so are those of another width than the vector with the smallest id.
Components are limited to 16384 in size, far above those of embeddings, so that distances
fit 64 bits.  With fewer vectors than entries the codebook is as short as the table.
Rows with the same id are coded each; ids that are null come last.  An empty table
gives an empty result.  Columns other than the three named are not read.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.tasks import ship_with_tasks
from reelsense.llm import metric_tree
from reelsense.llm.metric_tree import MetricTree, assign, build_tree
from reelsense.session import new_run_dir
from reelsense.sources.tables import read_table

ship_with_tasks(__name__)
ship_with_tasks(metric_tree.__name__)

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024  # components are kept as whole multiples of 1/1024
LARGEST = 1 << 24
TREE_VECTORS = 4096


def finite_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``vec_id, vector, label`` of the rows whose vector has only finite components."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"),
                           F.col(label_col).alias("label"))
            .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite))


def _parts(values: np.ndarray, width: int, parts: int) -> np.ndarray:
    """Integer components as part, vector, position."""
    whole = np.floor(SCALE * values.astype(np.float64)).clip(-LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(-1, parts, width // parts).swapaxes(0, 1)


def _packed(trees: list[MetricTree]) -> bytes:
    """Several trees as one compressed file of arrays."""
    arrays = {f"{i}_{f.name}": getattr(tree, f.name) for i, tree in enumerate(trees) for f in fields(tree)}
    small = {name: a.astype(np.int32) if name.endswith(("points", "order")) else a for name, a in arrays.items()}
    np.savez(file := io.BytesIO(), **small)
    return file.getvalue()


def _unpacked(data: bytes, parts: int) -> list[MetricTree]:
    arrays = np.load(io.BytesIO(data))
    return [MetricTree(**{f.name: arrays[f"{i}_{f.name}"] for f in fields(MetricTree)}) for i in range(parts)]


def write_trees(vectors: DataFrame, width: int, folder: str, parts: int = PARTS) -> None:
    """Stores vectors of one width as rows of ``ids, labels, trees``, the trees of all parts for some thousand vectors."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_VECTORS):
                chunk = batch.slice(start, TREE_VECTORS)
                values = chunk.column("vector").flatten().to_numpy(zero_copy_only=False)
                trees = _packed([build_tree(part) for part in _parts(values, width, parts)])
                ends = pa.array([0, chunk.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, chunk.column("vec_id")),
                     pa.ListArray.from_arrays(ends, chunk.column("label")), pa.array([trees], pa.binary())],
                    ["ids", "labels", "trees"])

    types = dict(vectors.dtypes)
    schema = f"ids array<{types['vec_id']}>, labels array<{types['label']}>, trees binary"
    vectors.where(F.size("vector") == width).mapInArrow(grow, schema).write.parquet(folder)


def moved_entries(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape
    sent = trees.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for data in batch["trees"]:
                for part, tree in enumerate(_unpacked(data, parts)):
                    _, count, total = assign(tree, sent.value[part])
                    counts[part] += count
                    sums[part] += total
        part, entry = counts.nonzero()
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry],
                                "total": list(sums[part, entry])})

    found = (trees.select("trees").mapInPandas(add_up, "part int, entry int, n long, total array<long>")
             .groupBy("part", "entry")
             .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", i)) for i in range(width)]).alias("total")))
    moved = codebooks.copy()
    for row in found.collect():  # at most one row for each entry
        moved[row["part"], row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return moved


def coded_vectors(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector in ``trees``."""
    parts = len(codebooks)
    sent = trees.sparkSession.sparkContext.broadcast(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(batch.column("trees").to_pylist()):
                ids, labels = batch.column("ids")[i].values, batch.column("labels")[i].values
                codes, error = np.empty((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(_unpacked(data, parts)):
                    nearest, _, _ = assign(tree, sent.value[part])
                    codes[tree.order, part] = nearest
                    error[tree.order] += ((tree.points - sent.value[part][nearest]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])

    types = dict(trees.dtypes)
    schema = f"vec_id {types['ids'][6:-1]}, label {types['labels'][6:-1]}, code string, error long"
    return trees.mapInArrow(code, schema)


def compress(vectors: DataFrame, folder: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of all finite vectors, and the codebooks by part and entry.

    The codebooks start as the parts of the vectors with the smallest ids.  The width has
    to be a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    finite = finite_vectors(vectors)
    start = finite.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    width = len(start[0]["vector"]) if start else parts
    if width % parts:
        raise ValueError(f"vectors of width {width} cannot be cut into {parts} equal parts")
    first = np.array([row["vector"] for row in start if len(row["vector"]) == width])
    codebooks = _parts(first.reshape(-1), width, parts)
    write_trees(finite, width, folder + "/trees", parts)
    trees = spark.read.parquet(folder + "/trees")
    for _ in range(rounds):
        codebooks = moved_entries(trees, codebooks)
    coded_vectors(trees, codebooks).write.parquet(folder + "/codes")
    return spark.read.parquet(folder + "/codes"), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in four bytes each, with the error of each and of its label."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings"), new_run_dir(spark, "vector_codes"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"))
