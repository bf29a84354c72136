"""Best-fit packing of tokenised documents into sequences of fixed length.

A document is its token ids and an end mark.  Only documents longer than a
sequence are cut.  Pieces are dealt evenly over tasks, each of which packs some
tens of thousands: best fit in falling order of length first, then a local
search that empties the least filled bins.  It moves a piece, exchanges one
piece for a shorter one or two pieces for one, always from an emptier to a
fuller bin, so the sum of squared fills grows with every step and the search
ends.  Each task leaves at most a bin or so more than one packing of all pieces.

Rows that repeat an id are documents of their own; ids may be null.  Pieces of equal length
are taken in the order in which they come.  An empty table gives no sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.functions.tasks import ship_with_tasks
from reelsense.llm.text import text_or_empty
from reelsense.llm.tokens import Encoder, broadcast_vocabulary
from reelsense.session import materialize
from reelsense.sources.tables import read_table

ship_with_tasks(__name__)

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
PIECES_PER_TASK = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_dir: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents: ``doc_id, piece, start, length, ids_crc32``.

    A document longer than ``capacity`` gives full pieces, the first of which may
    be shorter.  A null text counts as empty and gives one piece with the end mark.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_dir)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text")):
                ids = np.append(encoder.ids(text.as_py()), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                rows += [(at, i, start, end - start, zlib.crc32(ids[start:end]))
                         for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            at, piece, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), pa.array(piece.astype(np.int32)),
                                              *map(pa.array, numbers)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: each piece, longest first, goes to the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(i)
        else:
            room, at = capacity, len(bins)
            bins.append([i])
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def offers(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct totals of one or two pieces with these sizes, and for each one choice of pieces (-1: none).

    Pieces of equal size are alike, so one pair for each total stands for all pairs.
    """
    distinct, first, counts = np.unique(sizes, return_index=True, return_counts=True)
    low, high = np.triu_indices(len(distinct))
    apart = (low != high) | (counts[low] > 1)
    low, high = low[apart], high[apart]
    # The second of two pieces of one size is the next one of that size.
    second = np.array([first[b] if a != b else np.flatnonzero(sizes == distinct[a])[1] for a, b in zip(low, high)], np.int64)
    totals, at = np.unique(np.concatenate([distinct, distinct[low] + distinct[high]]), return_index=True)
    pieces = np.concatenate([np.stack([first, np.full(len(first), -1)], 1), np.stack([first[low], second], 1)])
    return totals, pieces[at]


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search: empties bins, least filled first, by moves and exchanges that increase the squared fill."""
    fewest = -(-int(lengths.sum()) // capacity)
    fill = np.array([lengths[b].sum() for b in bins], dtype=np.int64)
    order = np.argsort(fill, kind="stable")
    left = len(bins)
    # Pieces of bins with room; a piece of length 0 in each bin stands for taking nothing in exchange.
    open_bins = [int(b) for b in order if fill[b] < capacity]
    owner = np.array([b for b in open_bins for _ in [-1, *bins[b]]], dtype=np.int64)
    piece = np.array([i for b in open_bins for i in [-1, *bins[b]]], dtype=np.int64)
    size = np.where(piece < 0, 0, lengths[piece]) if len(piece) else piece
    for source in open_bins:
        if left <= fewest:
            break
        while fill[source]:
            own = np.flatnonzero((owner == source) & (piece >= 0))
            totals, choices = offers(size[own])
            # For every piece elsewhere, the largest total that fits in its place.
            largest = np.searchsorted(totals, size + capacity - fill[owner], "right") - 1
            gains = np.where((largest >= 0) & (owner != source) & (fill[owner] >= fill[source]), totals[largest] - size, 0)
            taken = int(gains.argmax())
            gain = int(gains[taken])
            if gain <= 0:
                break
            given = own[choices[largest[taken]][choices[largest[taken]] >= 0]]
            target = owner[taken]
            owner[given] = target
            if piece[taken] >= 0:
                owner[taken] = source
            fill[target] += gain
            fill[source] -= gain
        left -= fill[source] == 0
    changed: dict[int, list[int]] = {b: [] for b in open_bins}
    for b, i in zip(owner.tolist(), piece.tolist()):
        if i >= 0:
            changed[b].append(i)
    return [b for b in (changed.get(at, full) for at, full in enumerate(bins)) if b]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt out round-robin, so repeated rows or a hot document spread
    over all tasks.  The pieces are checkpointed first: a task that runs again
    gets the same ones.
    """
    pieces = materialize(pieces)
    tasks = -(-pieces.count() // pieces_per_task) or 1

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if len(batch)]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        lengths = table["length"].to_numpy()
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(table), np.int64), np.empty(len(table), np.int64)
        for number, members in enumerate(bins):
            sequence[members] = number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        sequence += TaskContext.get().partitionId() << 32
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(tasks).mapInArrow(fill, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(token_pieces(read_table(spark, data_dir, "documents")))
