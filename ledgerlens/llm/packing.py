"""Packing documents into training sequences: dominance reduction, then best fit.

How documents combine depends on their lengths alone, and there are no more
lengths than tokens in a sequence. So the documents are tokenised and counted by
length on the cluster, the plan is made from those few counts, and every
document finds its place from its length and its number among equals.

The plan first applies Martello and Toth's reduction: whenever some set of
lengths with the longest open document dominates every other way to fill its
sequence, that set is fixed for good. What remains goes, longest first, to the
fullest sequence with room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.token_ids import word_tokenizer


def dominating_partners(length: int, counts: np.ndarray, capacity: int) -> tuple[int, ...] | None:
    """Partners for ``length`` that are at least as good as any others, or None if there is no proof.

    ``counts`` holds the other open documents by length. A set dominates another
    if the other's documents can be split into groups that each fit the place of
    one of its own.
    """
    room = capacity - length
    sizes = np.flatnonzero(counts[:room + 1])
    if not len(sizes):
        return ()
    smallest = np.repeat(sizes[:3], np.minimum(counts[sizes[:3]], 3))[:3]
    best = int(sizes[-1])
    if best == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return (best,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # at most two partners fit: for each one, the largest second of no greater length
    ahead = np.searchsorted(sizes, room - sizes, side="right") - 1
    second = np.minimum(ahead, np.arange(len(sizes)) - (counts[sizes] < 2))
    pairs = second >= 0
    if (sizes[pairs] + sizes[second[pairs]]).max(initial=0) <= best:
        return (best,)
    beside = second[-1]
    if beside >= 0 and sizes[second[pairs]].max() <= sizes[beside]:
        return best, int(sizes[beside])
    return None


@dataclass
class PackingPlan:
    """Places by length: items ``rank`` to ``rank + n`` of a length fill sequences from ``sequence`` on,
    ``per`` in each, from ``offset`` on."""

    capacity: int
    sequences: int = 0
    placed: dict[int, int] = field(default_factory=dict)
    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def place(self, length: int, n: int, sequence: int, per: int, offset: int) -> None:
        rank = self.placed.get(length, 0)
        self.places.append((length, rank, sequence, per, offset))
        self.placed[length] = rank + n

    def reduce(self, counts: np.ndarray) -> None:
        """Fix all sets that provably dominate; ``counts`` keeps the rest."""
        for length in range(self.capacity, 0, -1):
            while counts[length]:
                counts[length] -= 1
                partners = dominating_partners(length, counts, self.capacity)
                counts[length] += 1
                if partners is None:
                    break
                used, times = np.unique([length, *partners], return_counts=True)
                n = int((counts[used] // times).min())
                offset = 0
                for size in (length, *partners):
                    self.place(size, n, self.sequences, 1, offset)
                    offset += size
                counts[used] -= n * times
                self.sequences += n

    def best_fit(self, counts: np.ndarray) -> None:
        """Put the rest, longest first, where the least room is left."""
        rooms: dict[int, list[tuple[int, int]]] = {}
        free = np.zeros(self.capacity + 1, bool)
        for length in np.flatnonzero(counts)[::-1].tolist():
            left = int(counts[length])
            while left:
                fitting = np.flatnonzero(free[length:])
                if len(fitting):
                    room = length + int(fitting[0])
                    first, n = rooms[room].pop()
                    free[room] = bool(rooms[room])
                else:
                    room, first = self.capacity, self.sequences
                    n = -(-left // (room // length))
                    self.sequences += n
                per = min(room // length, left)
                full = min(n, left // per)
                self.place(length, full * per, first, per, self.capacity - room)
                left -= full * per
                for size, start, many in ((room - per * length, first, full), (room, first + full, n - full)):
                    if many and size:
                        rooms.setdefault(size, []).append((start, many))
                        free[size] = True
        counts[:] = 0


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Plan for ``counts[length]`` documents of each length up to ``capacity``."""
    plan, rest = PackingPlan(capacity), counts.copy()
    plan.reduce(rest)
    plan.best_fit(rest)
    return plan


def _pieces(tokenizer_path: str, end_id: int, capacity: int):
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, task = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokenizer.encode(batch["text"].tolist()), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    seen[len(part)] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]) \
                .astype({"doc_id": "Int64"})
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; null and empty texts are that id
    alone. Only documents longer than a sequence are cut. Returns one row per
    piece: doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and
    offset (its place there; a sequence has no gaps). Other columns of ``docs``
    are ignored; rows that repeat an id, or have none, are packed like any other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(texts.mapInPandas(
        _pieces(tokenizer_path, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # no more rows than capacity
        counts[length] = n
    plan = plan_packing(counts, capacity)
    # a length's ranks fit below 2**44, so (length, rank) is one sortable number
    places = np.array(sorted(plan.places), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(((places[:, 0] << 44) + places[:, 1], places))

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, places = shared.value
        for batch in batches:
            length, rank = batch["length"].to_numpy(), (batch["before"] + batch["nth"]).to_numpy()
            _, first, sequence, per, offset = places[np.searchsorted(keys, (length << 44) + rank, side="right") - 1].T
            yield batch[["doc_id", "piece", "start", "length", "ids_crc32"]].assign(
                sequence_id=sequence + (rank - first) // per, offset=offset + (rank - first) % per * length)

    return pieces.join(before, ["length", "task"]).mapInPandas(
        locate, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
