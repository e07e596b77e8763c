"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A merge-type (BPE) model joins neighbouring pieces, the best-scored pair first.
With dropout, some candidate merges are skipped, so a word is cut differently
from time to time, which makes a model trained on the ids robust. Here a hash of
the document's id, the word's place in it, the place of the merge and a seed
decides what is skipped: every occurrence of a word is cut anew, and the same
seed always gives the same ids, on any cluster and after any failure.

Pieces never span a line end or a space after other signs, so a text's ids are
those of its words in a row. The merges of each distinct word without dropout are
remembered; an occurrence that skips none of them has the same ids, and only the
others are merged again. Short words are merged together as arrays; long ones
take their merges from an agenda.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import WORD_FACTOR, mix
from ledgerlens.llm.word_numbers import WordNumbers

CHUNK = re.compile(r" *[^ \n]+|\n| +")
NONE = np.iinfo(np.int32).max
#: Words of more signs are merged by agenda, one by one.
SHORT = 48
MASK = 2**64 - 1


def _mix(x: int) -> int:
    """``mix`` for one number."""
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & MASK
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & MASK
    return x ^ (x >> 31)


class MergeDropout:
    """Encoder and decoder for a merge-type SentencePiece model file."""

    REMEMBERED = 1_000_000

    def __init__(self, path: str, dropout: float, seed: int):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.limit, self.seed = int(dropout * MASK), seed
        self.bytes_of = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        pieces = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[piece.replace("▁", " ")] = i
                self.bytes_of[i] = piece.replace("▁", " ").encode()
        self.pieces = size
        symbols = dict(pieces)
        for piece in pieces:
            for sign in piece:  # signs that are no piece themselves may still merge into one
                symbols.setdefault(sign, len(symbols) + size)
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = i
        merges = {(symbols[p[:k]], symbols[p[k:]]): i for p, i in pieces.items() for k in range(1, len(p))
                  if p[:k] in symbols and p[k:] in symbols}
        order = sorted(pieces.values(), key=lambda i: (-model.get_score(i), i))
        self.piece_at = np.array(order, np.int32)  # by rank: the best score first
        self.rank_of = np.full(size, NONE, np.int32)
        self.rank_of[self.piece_at] = np.arange(len(order), dtype=np.int32)
        self.merges = merges
        keys = np.array([(a << 32) + b for a, b in merges], np.int64)
        self.merge_keys = np.sort(keys)
        self.merge_ranks = self.rank_of[np.fromiter(merges.values(), np.int64)][np.argsort(keys)]
        self._forget()

    def _forget(self) -> None:
        self.known = WordNumbers(self.REMEMBERED)
        # where the ids and the merges of each word end, and of the one before the first
        self.id_ends, self.pool = np.zeros(1, np.int64), np.empty(0, np.int32)
        self.merge_ends, self.places = np.zeros(1, np.int64), np.empty(0, np.uint64)

    def _ranks(self, left: np.ndarray, right: np.ndarray, key: np.ndarray | None, start: np.ndarray,
               end: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair would make; NONE if it makes none or the merge is skipped."""
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.merge_keys, pair), len(self.merge_keys) - 1)
        found = (self.merge_keys[at] == pair) & (left >= 0) & (right >= 0)
        if self.limit and key is not None:
            place = (start.astype(np.uint64) << np.uint64(32)) + end.astype(np.uint64)
            found &= mix(key ^ mix(place)) >= np.uint64(self.limit)
        return np.where(found, self.merge_ranks[at], NONE)

    def merge_short(self, words: list[str], keys: np.ndarray | list[int] | None,
                    made: list[tuple] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """What is left of the words after all merges: starts in the joined words, and symbols.

        Without ``keys`` no merge is skipped. ``made`` receives the merges: word, start and end of each.
        """
        sizes = np.array([len(w) for w in words])
        symbols = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        first = np.cumsum(sizes) - sizes
        start = np.arange(len(symbols)) - first[word]
        position = np.arange(len(symbols))  # of each symbol in the joined words
        key = None if keys is None else np.array(keys, np.uint64)

        def key_of(rows: np.ndarray) -> np.ndarray | None:
            return None if key is None else key[word[rows]]

        merged = symbols.copy()
        alive = np.ones(len(symbols), bool)
        end = start + 1
        last = np.append(word[1:] != word[:-1], True)
        rank = np.full(len(symbols), NONE, np.int32)
        pairs = np.flatnonzero(~last)
        rank[pairs] = self._ranks(symbols[pairs], symbols[pairs + 1], key_of(pairs), start[pairs], end[pairs + 1])
        while len(symbols):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            # rank and place in one number: the best pair of each word, the leftmost among equals
            best = np.minimum.reduceat((rank.astype(np.int64) << 32) + np.arange(len(rank)), heads)
            going = (best >> 32) < NONE
            at = best[going] & 0xFFFFFFFF
            if not len(at):
                break
            if made is not None:
                made.append((word[at], start[at], end[at + 1]))
            symbols[at] = self.piece_at[rank[at]]
            merged[position[at]] = symbols[at]
            alive[position[at + 1]] = False
            end[at] = end[at + 1]
            last[at] = last[at + 1]
            keep = np.repeat(going, np.diff(np.append(heads, len(word))))
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            symbols, word, start, end, last, rank, position = (
                x[keep] for x in (symbols, word, start, end, last, rank, position))
            touched = np.zeros(len(rank), bool)
            touched[moved] = True
            touched[moved[moved > 0] - 1] = True
            rank[touched] = NONE
            changed = np.flatnonzero(touched & ~last)
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1], key_of(changed), start[changed],
                                        end[changed + 1])
        return np.flatnonzero(alive), merged[alive]

    def merge_long(self, word: str, key: int | None, made: list[tuple] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The same for one word, with its merges taken from an agenda."""
        symbols = self.symbol_of[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)].tolist()
        end, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def propose(left: int) -> None:
            right = end[left]
            if right < len(symbols) and (piece := self.merges.get((symbols[left], symbols[right]))) is not None:
                place = ((left << 32) + end[right]) & MASK
                if not self.limit or key is None or _mix(key ^ _mix(place)) >= self.limit:
                    heapq.heappush(agenda, (int(self.rank_of[piece]), left, right, end[right]))

        for i in range(len(symbols)):
            propose(i)
        gone = bytearray(len(symbols))
        while agenda:
            rank, left, right, stop = heapq.heappop(agenda)
            if gone[left] or gone[right] or end[left] != right or end[right] != stop:
                continue
            if made is not None:
                made.append(([0], [left], [stop]))
            symbols[left], end[left], gone[right] = int(self.piece_at[rank]), stop, 1
            if stop < len(symbols):
                before[stop] = left
            propose(left)
            if before[left] >= 0:
                propose(before[left])
        left = np.flatnonzero(np.frombuffer(gone, np.uint8) == 0)
        return left, np.array(symbols)[left]

    def _ids(self, words: list[str], starts: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids; a symbol that is no piece becomes the bytes of its sign."""
        joined, width = "".join(words), np.ones(len(symbols), np.int64)
        raw = {i: joined[starts[i]].encode("utf-8", "replace")
               for i in np.flatnonzero((symbols < 0) | (symbols >= self.pieces)).tolist()}
        width[list(raw)] = [len(x) for x in raw.values()]
        place = np.concatenate([[0], np.cumsum(width)])
        ids = np.repeat(symbols, width)
        for i, data in raw.items():
            ids[place[i]:place[i + 1]] = self.byte_ids[np.frombuffer(data, np.uint8)]
        ends = place[np.searchsorted(starts, np.cumsum([len(w) for w in words]))]
        return np.diff(ends, prepend=0), ids.astype(np.int32)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids and merges of ``words`` without dropout."""
        for short, group in groupby(words, lambda w: len(w) <= SHORT):
            for some in [list(group)] if short else ([w] for w in group):
                made: list[tuple] = [(np.empty(0, np.int64),) * 3]
                merge = self.merge_short(some, None, made) if short else self.merge_long(some[0], None, made)
                counts, ids = self._ids(some, *merge)
                word, start, end = (np.concatenate(x).astype(np.int64) for x in zip(*made, strict=True))
                places = mix((start.astype(np.uint64) << np.uint64(32)) + end.astype(np.uint64))
                self.id_ends = np.append(self.id_ends, len(self.pool) + np.cumsum(counts))
                self.pool = np.append(self.pool, ids)
                self.merge_ends = np.append(self.merge_ends, len(self.places) + np.cumsum(np.bincount(word, minlength=len(some))))
                self.places = np.append(self.places, places[np.argsort(word, kind="stable")])

    def keys_of(self, doc_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A key for each word of documents with so many words, from the document's id and the word's place."""
        docs = mix(doc_ids.astype(np.int64).view(np.uint64) + np.uint64(self.seed * int(WORD_FACTOR) & MASK))
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return mix(np.repeat(docs, sizes) + (place + 1).astype(np.uint64) * WORD_FACTOR)

    def encode(self, texts: list[str | None], doc_ids: list[int] | None = None) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none. Without ``doc_ids`` texts count from 0."""
        if self.known.full():
            self._forget()
        chunks = [CHUNK.findall(" " + t) if t else [] for t in texts]
        words, sizes = list(chain.from_iterable(chunks)), np.array([len(c) for c in chunks], np.int64)
        entry = self.known.numbers(words, self._learn)
        starts, pool = self.id_ends[entry], self.pool
        counts = self.id_ends[entry + 1] - starts
        if self.limit:
            keys = self.keys_of(np.arange(len(texts)) if doc_ids is None else np.array(doc_ids), sizes)
            first = self.merge_ends[entry]
            n = self.merge_ends[entry + 1] - first
            places = self.places[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
            skipped = mix(np.repeat(keys, n) ^ places) < np.uint64(self.limit)
            again = np.unique(np.repeat(np.arange(len(words)), n)[skipped])
            short = np.array([len(words[i]) <= SHORT for i in again.tolist()], bool)
            groups = [again[short]] * bool(short.any()) + [again[i:i + 1] for i in np.flatnonzero(~short)]
            parts, end = [pool], len(pool)
            for group in groups:
                own = [words[i] for i in group.tolist()]
                merge = self.merge_short(own, keys[group]) if len(own[0]) <= SHORT else self.merge_long(own[0], int(keys[group[0]]))
                counts[group], ids = self._ids(own, *merge)
                starts[group] = end + np.cumsum(counts[group]) - counts[group]
                parts.append(ids)
                end += len(ids)
            pool = np.concatenate(parts)
        ids = pool[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]
        return np.split(ids, ends[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text that gave ``ids``, exactly."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@cache
def merge_dropout(path: str, dropout: float, seed: int) -> MergeDropout:
    """One encoder for each setting and process, so that its remembered words serve later tasks."""
    return MergeDropout(path, dropout, seed)


def encode_documents(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ids, n_tokens and lossless (whether decoding gives back the whole text).

    A null text has null ids and is lossless; an empty text has no ids. Another
    ``seed`` cuts the same texts differently, and so does another id; rows without
    an id count as one document's. Other columns of ``docs`` are
    ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = merge_dropout(model_path, dropout, seed)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                ids = encoder.encode(part["text"].tolist(), part["doc_id"].fillna(-1).tolist())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").array,
                    "ids": [None if t is None else x for t, x in zip(part["text"], ids, strict=True)],
                    "n_tokens": [len(x) for x in ids],
                    "lossless": [encoder.decode(x) == (t or "") for t, x in zip(part["text"], ids, strict=True)]})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInPandas(encode, "doc_id long, ids array<int>, n_tokens long, lossless boolean")
