"""Ranked search of all documents for a given set of items, without an index of the documents.

The terms of all items form one Aho-Corasick automaton.  Running it over a text counts
every item term in one pass, and its outputs lead from a term to the items that hold it.
Separators become a guard character that every term starts and ends with, so that a
term never matches inside a longer one.

A first scan counts how many documents hold each term; a second one scores.  Each task
keeps the best documents of every item and passes on only those.  The automaton and the
items are sent to all tasks; items beyond ``BLOCK_BYTES`` of text are searched in
several blocks, each with its own two scans.

Defined results: a null text has no terms and is no document for the averages.  Equally
good documents rank by id, those without an id last; rows that repeat an id rank each.
Equal item rows count once, and different texts under one item id count as one item.
Items without any term and empty tables give no rows.  Columns other than id and text
are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.functions.tasks import ship_with_tasks
from reelsense.session import materialize
from reelsense.sources.tables import read_table

ship_with_tasks(__name__)

BEST = 20
BLOCK_BYTES = 1 << 24  # of item texts searched at once
SCORES_AT_ONCE = 1 << 20
FOUND = "item_id long, doc_id long, score long"

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)}
GUARD_SEPARATORS = bytes(b if b in _TERM_BYTES else 0 for b in range(256)).lower()


def guarded(text: bytes) -> str:
    """A UTF-8 text, one character a byte, with A-Z lowered and a guard around and between its terms."""
    return f"\0{text.translate(GUARD_SEPARATORS).decode('latin-1')}\0"


def count_terms(text: str) -> int:
    """The number of terms of a guarded text, repeats included."""
    separators = np.frombuffer(text.encode("latin-1"), np.uint8) == 0
    return int(np.count_nonzero(separators[:-1] & ~separators[1:]))


@dataclass
class ItemTerms:
    """The distinct terms of a block of items.

    ``items[start[t]:start[t + 1]]`` are the numbers of the items that hold term ``t``,
    ``repeats`` says how often each does.
    """

    ids: list[int | None]
    terms: list[str]
    start: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f"\0{term}\0", number)
        found.make_automaton()
        return found


def item_terms(items: dict[int | None, list[str]]) -> ItemTerms:
    """The terms of the texts that each item id stands for."""
    counts: dict[str, dict[int, int]] = {}
    for number, texts in enumerate(items.values()):
        for text in texts:
            for term in filter(None, guarded(text.encode()).split("\0")):
                of_term = counts.setdefault(term, {})
                of_term[number] = of_term.get(number, 0) + 1
    return ItemTerms(list(items), list(counts), np.cumsum([0, *map(len, counts.values())]),
                     np.array([i for held in counts.values() for i in held], np.int64),
                     np.array([n for held in counts.values() for n in held.values()], np.int64))


def _frequencies(automaton: ahocorasick.Automaton, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the item terms in a guarded text, and how often each occurs."""
    return np.unique(np.fromiter(map(itemgetter(1), automaton.iter(text)), np.int64), return_counts=True)


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    for text in batch.column("text").cast(pa.binary()):
        yield guarded(text.as_py() or b"")


def term_statistics(docs: DataFrame, items: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Over all documents: those with a term, their terms, and the documents that hold each item term."""
    sent = docs.sparkSession.sparkContext.broadcast(asdict(items))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = ItemTerms(**sent.value)
        automaton, held = items.automaton(), np.zeros(len(items.terms), np.int64)
        documents = terms = 0
        for batch in batches:
            for text in _texts(batch):
                n = count_terms(text)
                documents, terms = documents + (n > 0), terms + n
                held[_frequencies(automaton, text)[0]] += 1
        some = held.nonzero()[0]
        # The row of term -1 has the totals.
        yield pa.RecordBatch.from_arrays([pa.array([-1, *some]), pa.array([documents, *held[some]]),
                                          pa.array([terms, *[0] * len(some)], pa.int64())], ["term", "documents", "terms"])

    found = (docs.select("text").mapInArrow(count, "term long, documents long, terms long")
             .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect())
    held, documents, terms = np.zeros(len(items.terms), np.int64), 0, 0
    for row in found:  # one row for each item term at most
        if row["term"] < 0:
            documents, terms = row["documents"], row["terms"]
        else:
            held[row["term"]] = row["documents"]
    return documents, terms, held


def item_scores(items: ItemTerms, weights: np.ndarray, found: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Scores of some documents for all items: each document given by its item terms, their counts and its length mark."""
    scores = np.zeros((len(found), len(items.ids)), np.int64)
    for row, (terms, times, mark) in zip(scores, found):
        gain = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * mark))
        sizes = items.start[terms + 1] - items.start[terms]
        # Places of all entries of these terms in the lists of items.
        at = np.repeat(items.start[terms] - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())
        np.add.at(row, items.items[at], np.repeat(gain, sizes) * items.repeats[at])
    return scores


def best_rows(item: np.ndarray, score: np.ndarray, no_id: np.ndarray, doc_id: np.ndarray, best: int) -> np.ndarray:
    """Numbers of the ``best`` rows of each item: highest score, then smallest id."""
    order = np.lexsort((doc_id, no_id, -score, item))
    ordered = item[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < best]


def search_block(docs: DataFrame, items: ItemTerms, best: int = BEST) -> DataFrame:
    """``item_id, doc_id, score`` of the best documents that each task has for each item."""
    if not items.terms:
        return docs.sparkSession.createDataFrame([], FOUND)
    documents, all_terms, held = term_statistics(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((asdict(items), weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = ItemTerms(**sent.value[0]), sent.value[1]
        automaton = items.automaton()
        top = [np.empty(0, kind) for kind in (np.int64, np.int64, bool, np.int64)]  # item, score, no_id, doc_id
        least = np.ones(len(items.ids), np.int64)  # a score below it cannot be among the best
        step = max(1, SCORES_AT_ONCE // max(1, len(items.ids)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                found = [(*_frequencies(automaton, text), 75 + 25 * count_terms(text) * documents // max(all_terms, 1))
                         for text in _texts(part)]
                scores = item_scores(items, weights, found)
                row, item = (scores >= least).nonzero()
                ids = part.column("doc_id")
                new = item, scores[row, item], ids.is_null().to_numpy(False)[row], ids.fill_null(0).to_numpy()[row]
                top = [np.concatenate(pair) for pair in zip(top, new)]
                kept = best_rows(*top, best)
                top = [column[kept] for column in top]
                full = np.flatnonzero(np.bincount(top[0], minlength=len(least)) >= best)
                least[full] = top[1][np.searchsorted(top[0], full, "right") - 1]
        item, score, no_id, doc_id = top
        yield pa.RecordBatch.from_arrays(
            [pa.array([items.ids[i] for i in item], pa.int64()), pa.array(doc_id, mask=no_id), pa.array(score)],
            ["item_id", "doc_id", "score"])

    return docs.mapInArrow(rank, FOUND)


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the documents that match each item's text best, at most ``best``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = materialize(items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
                          .distinct())
    blocks = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    found = None
    for block in range(blocks):
        of_block: dict[int | None, list[str]] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            of_block.setdefault(row["item_id"], []).append(row["text"])
        ranked = search_block(texts, item_terms(of_block), best)
        found = ranked if found is None else found.unionByName(ranked)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
