"""Token ids of many texts, encoding each distinct word once.

The tokenizer never forms a token across white space, so a text's ids are those
of its words in a row. Words are found and hashed as byte arrays; only words not
met before go through the tokenizer.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Tokenizer

FACTOR = 0x9E3779B97F4A7C15
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Bytes of text hashed at a time, and words remembered at most.
SLICE_BYTES, REMEMBERED = 2_000_000, 1_500_000


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(2 * SLICE_BYTES, base % 2**64, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return powers(FACTOR), powers(pow(FACTOR, -1, 2**64))


def _word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; a full stop or comma that ends a word after an ASCII letter stands alone."""
    gap = np.concatenate([[True], (data == 32) | (data == 10), [True]])
    letter = (data >= 97) & (data <= 122)
    alone = np.zeros(len(gap), bool)
    alone[2:-1] = ((data[1:] == 46) | (data[1:] == 44)) & letter[:-1] & gap[3:]
    starts = ~gap & (np.concatenate([[True], gap[:-1]]) | alone)
    ends = (gap | alone) & ~np.concatenate([[True], gap[:-1]])
    return np.flatnonzero(starts) - 1, np.flatnonzero(ends) - 1


class WordTokenizer:
    """Encodes texts with a lower-casing word-level BPE tokenizer file whose words end in ``</w>``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of single words. Words of letters only are encoded together and cut at word ends."""
        plain = [i for i, w in enumerate(words) if w.isalpha()]
        found: list = [None] * len(words)
        for k in range(0, len(plain), 2_000):
            some = plain[k:k + 2_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words[i] for i in some)],
                                                            add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.word_end[ids]) + 1
            if len(ends) == len(some):
                for i, part in zip(some, np.split(ids, ends[:-1]), strict=True):
                    found[i] = part
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest],
                                                                     add_special_tokens=False), strict=True):
            found[i] = np.array(encoded.ids, np.uint32)
        return found

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = self._encode_words(words)
        counts = np.array([len(x) for x in ids], np.int64)
        starts = len(self.pool) + np.cumsum(counts) - counts
        self.pool = np.concatenate([self.pool, *ids])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts, self.counts = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.starts, starts), (self.counts, counts)))

    def _encode_slice(self, texts: list[bytes]) -> list[np.ndarray]:
        joined = b"\n".join(texts)
        data = np.frombuffer(joined, np.uint8)
        starts, ends = _word_spans(data)
        if not len(starts):
            return [np.empty(0, np.uint32)] * len(texts)
        forward, inverse = _powers() if len(data) < 2 * SLICE_BYTES else (None, None)
        if forward is None:  # one very long text: hash its words one by one
            codes = np.array([hash_word(joined[s:e]) for s, e in zip(starts, ends, strict=True)], np.uint64)
        else:
            sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1))
                                                             * forward[:len(data)], dtype=np.uint64)])
            codes = (sums[ends] - sums[starts]) * inverse[starts]
        distinct, first, position = np.unique(codes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            self._learn(distinct[new], [joined[starts[i]:ends[i]].decode() for i in first[new]])
        entry = np.searchsorted(self.keys, distinct)[position]
        counts = self.counts[entry]
        total = np.cumsum(counts)
        ids = self.pool[np.repeat(self.starts[entry] - total + counts, counts) + np.arange(total[-1])]
        text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        words_before = np.searchsorted(starts, text_starts[1:])
        return np.split(ids, np.concatenate([[0], total])[words_before])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, as the tokenizer gives them for the whole text; a null text has none."""
        found: list = [None] * len(texts)
        waiting: list[int] = []
        data: list[bytes] = []
        size = 0
        for i, text in enumerate(texts):
            text = text or ""
            if any(special in text for special in self.specials):
                found[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                continue
            waiting.append(i)
            data.append(text.encode().translate(LOWER))
            size += len(data[-1]) + 1
            if size >= SLICE_BYTES:
                for k, ids in zip(waiting, self._encode_slice(data), strict=True):
                    found[k] = ids
                waiting, data, size = [], [], 0
        if data:
            for k, ids in zip(waiting, self._encode_slice(data), strict=True):
                found[k] = ids
        return found


def hash_word(word: bytes) -> int:
    """The hash that the array form gives a word."""
    value = 0
    for byte in reversed(word):
        value = (value * FACTOR + byte + 1) % 2**64
    return value


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and process, so that its remembered words serve later tasks."""
    return WordTokenizer(path)
