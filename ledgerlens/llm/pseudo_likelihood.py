"""Language-model scores by masked pseudo-likelihood.

A network reads the words on both sides of a masked one and predicts it. A
text's score is the sum of the log-probabilities of all its words, each masked
in turn.

Words belong to classes: the most frequent ones have their own, the others share
hashed ones. A window then is one of a fixed number of class triples, and their
counts over the whole corpus hold all that a pass over the corpus could teach
the network. So the corpus is counted on the cluster, and the network is trained
on the counts, with the same result however the corpus is partitioned.

The network gives the probability of a word's class. It is multiplied by the
word's own share of its class, counted over the whole corpus, so that a real
word scores higher than a garbled one of the same class. The counts of common
words are held in memory; those of all others, however many, are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: Classes in all; those shared by rarer words; the class beyond either end of a text.
CLASSES, SHARED = 128, 16
EDGE = CLASSES - 1


def split_words(text: str | None) -> list[str]:
    return (text or "").lower().split()


class WordClasses(dict):
    """Class of each word; rarer ones are hashed and remembered for the next text."""

    def __init__(self, frequent: list[str]):
        super().__init__({word: i for i, word in enumerate(frequent)})
        self.frequent = frequent

    def __missing__(self, word: str) -> int:
        if len(self) >= 400_000:
            self.clear()
            self.update({w: i for i, w in enumerate(self.frequent)})
        found = self[word] = EDGE - SHARED + zlib.crc32(word.encode("utf-8", "replace")) % SHARED
        return found

    def windows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(context, class) of every word; the context numbers the pair of classes beside it."""
        padded = np.full(len(words) + 2, EDGE)
        padded[1:-1] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return padded[:-2] * CLASSES + padded[2:], padded[1:-1]


def train_network(counts: np.ndarray, width: int = 32, steps: int = 200, rate: float = 0.03, seed: int = 1) -> np.ndarray:
    """Log-probability of each class in each context, from a network trained on ``counts[context, class]``.

    The hidden layer adds a vector for the left class to one for the right
    class; weights follow Adam on the exact gradient over all counted windows.
    """
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (CLASSES, width)), rng.normal(0, 0.1, (CLASSES, width)),
               rng.normal(0, 0.1, (width, CLASSES)), np.log(counts.sum(axis=0) + 1.0)]
    weights = [w.astype(np.float32) for w in weights]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    seen = np.flatnonzero(counts.sum(axis=1))
    left, right = np.divmod(seen, CLASSES)
    share = (counts[seen] / max(1, counts.sum())).astype(np.float32)
    total = share.sum(axis=1, keepdims=True)

    def forward(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(weights[0][left] + weights[1][right])
        logits = hidden @ weights[2] + weights[3]
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    for step in range(1, steps + 1 if len(seen) else 1):
        hidden, log_p = forward(left, right)
        error = np.exp(log_p) * total - share
        back = (error @ weights[2].T) * (1 - hidden**2)
        sides = [np.zeros_like(weights[0]), np.zeros_like(weights[1])]
        np.add.at(sides[0], left, back)
        np.add.at(sides[1], right, back)
        for w, (mean, square), slope in zip(weights, moments, [*sides, hidden.T @ error, error.sum(axis=0)], strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return forward(*np.divmod(np.arange(CLASSES**2), CLASSES))[1]


@dataclass
class WindowModel:
    """Log-probabilities of classes, and of words within the classes that they share.

    A word seen n times has the share (n + 1) / size of its class; the size
    leaves room for one unseen word.
    """

    frequent: list[str]
    log_p: np.ndarray  # context, class
    log_size: np.ndarray  # of each class; 0 for a word's own
    common: dict[str, float]  # log(n + 1) of common words
    others: DataFrame | None  # the same for all other words: word, log_n

    def score(self, text: str | None, classes: WordClasses) -> tuple[int, float, list[str]]:
        """Number of words, summed log-probability without log(n + 1) of uncommon words, and those words."""
        words = split_words(text)
        context, own = classes.windows(words)
        total = (self.log_p[context, own] - self.log_size[own]).sum(dtype=np.float64)
        sharing = [words[i] for i in np.flatnonzero(own >= EDGE - SHARED).tolist()]
        counts = list(map(self.common.get, sharing))
        return (len(words), float(total + sum(n for n in counts if n is not None)),
                [w for w, n in zip(sharing, counts, strict=True) if n is None])


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(split_words(text))
        if len(counts) > 1_000_000:
            yield from _slices(counts)
            counts = Counter()
    yield from _slices(counts)


def _slices(counts: Counter) -> Iterator[pd.DataFrame]:
    words, n = list(counts), list(counts.values())
    for start in range(0, len(words), 50_000):
        yield pd.DataFrame({"word": words[start:start + 50_000], "n": n[start:start + 50_000]})


def _least_common(words: DataFrame, held: int) -> float:
    """A count that at most ``held`` words reach."""
    level = F.floor(8 * F.log2("n")).alias("level")
    least, n_words = float("inf"), 0
    for row in words.groupBy(level).agg(F.min("n").alias("least"), F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        n_words += row.words
        if n_words > held:
            break
        least = row.least
    return least


def fit_window_model(docs: DataFrame, text_col: str = "text", held: int = 200_000) -> WindowModel:
    """Count every word and window of the corpus, and train the network on them.

    At most ``held`` words have their counts in memory; it does not change any score.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    words = stored(texts.mapInPandas(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = [r.word for r in words.orderBy(F.desc("n"), "word").limit(EDGE - SHARED).collect()]

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, counts = WordClasses(frequent), np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 500):
                parts = [classes.windows(split_words(t)) for t in batch["text"].iloc[start:start + 500]]
                cells = np.concatenate([context * CLASSES + own for context, own in parts])
                counts += np.bincount(cells, minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": cells, "n": counts[cells]})

    cells = texts.mapInPandas(windows, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros(CLASSES**3)
    counts[cells["cell"]] = cells["n"]

    sharing = words.where(~F.col("word").isin(frequent))
    log_size = np.zeros(CLASSES)
    shared_class = (F.lit(EDGE - SHARED) + F.crc32("word") % SHARED).alias("class")
    for row in sharing.groupBy(shared_class).agg(F.sum(F.col("n") + 1).alias("size")).collect():
        log_size[row["class"]] = np.log(row["size"] + 1)
    least = F.lit(_least_common(words, held))
    log_n = sharing.select("word", F.log(F.col("n") + 1).alias("log_n"), (F.col("n") >= least).alias("common"))
    common = log_n.where("common").select("word", "log_n").toArrow().to_pandas()
    return WindowModel(frequent, train_network(counts.reshape(-1, CLASSES)), log_size,
                       dict(zip(common["word"], common["log_n"], strict=True)),
                       log_n.where("not common").select("word", "log_n"))


def score_documents(docs: DataFrame, model: WindowModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, log_likelihood (the sum over its words) and mean_log_likelihood.

    Texts without words, null ones too, have a sum of 0 and no mean. Other
    columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, others=None))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = WordClasses(shared.value.frequent)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                n_words, sums, uncommon = zip(*[shared.value.score(t, classes) for t in part["text"]], strict=True)
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").array, "n_words": n_words, "sum": sums,
                                    "uncommon": uncommon})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # ids may repeat or be missing, so rows are numbered, and stored to keep their numbers
    scored = stored(texts.mapInPandas(score, "doc_id long, n_words long, sum double, uncommon array<string>")
                    .withColumn("row", F.monotonically_increasing_id()), "scores")
    added = (scored.select("row", F.explode("uncommon").alias("word")).join(model.others, "word")
             .groupBy("row").agg(F.sum("log_n").alias("added")))
    total = F.col("sum") + F.coalesce("added", F.lit(0.0))
    return (scored.join(added, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
