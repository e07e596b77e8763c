"""BPE encoding from a priority queue of merge ranks, and decoding from the vocabulary.

A word starts as a doubly linked list of its byte symbols. Every neighbouring
pair that the vocabulary can merge waits in a queue, best rank first. Each merge
joins two symbols and queues the pairs on both sides of the result; entries whose
pair has changed since are stale and skipped, so a word of n bytes takes
O(n log n) steps. No merge crosses white space, so a text's ids are those of its
words in a row, and each distinct word is merged once and remembered.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.word_numbers import WordNumbers

WORD_END = "</w>"
#: Python takes these signs for white space, the vocabulary's own patterns do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
WORD = re.compile("(?:\\S|[\x1c-\x1f])+")
#: Words and parts of words remembered at most.
WORDS, PARTS = 600_000, 200_000


class RankedMerges:
    """Encoder and decoder for a lower-casing BPE vocabulary file whose words end in ``</w>``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # the file's own rules for spelling and splitting words; its merges are done here
        rules = Tokenizer.from_file(path)
        self.normalize, self.split_word = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        pattern = stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split_ascii = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")).findall
        self.symbols = {s: i for s, i in vocabulary.items() if len(s.removesuffix(WORD_END)) == 1}
        self.strings = [""] * (1 + max(chain(vocabulary.values(), self.special.values())))
        for text, i in chain(vocabulary.items(), self.special.items()):
            self.strings[i] = text
        self.rank_of = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.part_ids = lru_cache(PARTS)(self._part_ids)
        self._forget()

    def _forget(self) -> None:
        self.known = WordNumbers(WORDS)
        self.ends, self.pool = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def merge(self, symbols: list[int]) -> list[int]:
        """What is left of one word's symbols after all merges."""
        rank_of, size = self.rank_of.get, len(symbols)
        ranks = [*map(rank_of, zip(symbols, symbols[1:])), None]  # of the pair that begins at each symbol
        # the best rank comes first, and the leftmost among equals
        queue = [(rank << 32) + i for i, rank in enumerate(ranks) if rank is not None]
        if not queue:
            return symbols
        heapq.heapify(queue)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while queue:
            entry = heapq.heappop(queue)
            left, rank = entry & 0xFFFFFFFF, entry >> 32
            if ranks[left] != rank:
                continue  # stale: the pair has changed since
            symbols[left] = merged = self.merged[rank]
            right = after[left]
            ranks[right] = ranks[left] = None
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if (rank := rank_of((merged, symbols[right]))) is not None:
                    ranks[left] = rank
                    heapq.heappush(queue, (rank << 32) + left)
            if (previous := before[left]) >= 0:
                ranks[previous] = rank = rank_of((symbols[previous], merged))
                if rank is not None:
                    heapq.heappush(queue, (rank << 32) + previous)
        left, found = 0, []
        while left < size:
            found.append(symbols[left])
            left = after[left]
        return found

    def _part_ids(self, part: str) -> list[int]:
        """Ids of a part that no merge leaves, its bytes written as the vocabulary's signs."""
        return self.merge([*map(self.symbols.__getitem__, part[:-1]), self.symbols[part[-1] + WORD_END]])

    def word_ids(self, word: str) -> list[int]:
        """Ids of a run of signs without white space."""
        if word.isascii() and word.isprintable():
            parts = self.split_ascii(word.lower())
        else:
            parts = [part for part, _ in self.split_word(self.normalize(word))]
        return self.part_ids(parts[0]) if len(parts) == 1 else list(chain.from_iterable(map(self.part_ids, parts)))

    def _learn(self, words: list[str]) -> None:
        ids = list(map(self.word_ids, words))
        self.ends = np.append(self.ends, len(self.pool) + np.cumsum(list(map(len, ids))))
        self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(ids), np.uint32))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts without special tokens."""
        if self.known.full():
            frequent = self.known.frequent()
            self._forget()
            self.known.numbers(frequent, self._learn)
        found = [WORD.findall(t) if SEPARATORS.search(t) else t.split() for t in texts]
        number = self.known.numbers(chain.from_iterable(found), self._learn)
        first = self.ends[number]
        counts = self.ends[number + 1] - first
        ends = np.cumsum(counts)
        ids = self.pool[np.repeat(first - ends + counts, counts) + np.arange(counts.sum())]
        return np.split(ids, np.append(0, ends)[np.cumsum([len(f) for f in found])[:-1]])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none. The text of a special token gives its id."""
        parts = [self.split_special.split(t or "") for t in texts]
        ids = iter(self._encode([p for some in parts for p in some[::2]]))
        return [next(ids) if len(some) == 1 else
                np.concatenate([np.array([self.special[p]], np.uint32) if i % 2 else next(ids) for i, p in enumerate(some)])
                for some in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings of ``ids``, with a space between them, as the file states no other way."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@cache
def ranked_merges(path: str) -> RankedMerges:
    """One encoder for each file and process, so that its remembered words serve later tasks."""
    return RankedMerges(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, ``ids`` and ``decoded``.

    ``ids`` holds the token ids of the whole text as little-endian unsigned 32-bit numbers, as files for training do;
    ``decoded`` is the text that the vocabulary gives for them. Null and empty texts have no ids. Rows without an id,
    repeated rows and repeated ids each keep their own row. Other columns of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ranked_merges(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                ids = encoder.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "ids": [x.astype("<u4").tobytes() for x in ids],
                                    "decoded": list(map(encoder.decode, ids))})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInPandas(encode, "doc_id long, ids binary, decoded string")
