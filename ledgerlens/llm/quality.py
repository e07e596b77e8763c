"""Quality scores by the vote of the nearest labelled documents.

A text is described by the shapes of its words (case, digits, attached
punctuation) and by how often words repeat. Latent-semantic analysis of a
bounded labelled sample turns these counts into short vectors. The labelled
vectors are broadcast, every document is compared with all of them by cosine,
and the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Bytes by class: a for lower-case and non-ASCII letters, A for capitals, 0 for digits; others as they are.
CLASSES = bytes(97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
                for b in range(256))
RUN = re.compile(rb"(.)\1+", re.DOTALL)


class Shapes(dict):
    """Word shape with runs shortened to one sign, remembered for the next text."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= 200_000:
            self.clear()
        shape = self[word] = RUN.sub(rb"\1", word)[:12]
        return shape


def text_terms(text: str | None, shapes: Shapes) -> dict[bytes, float]:
    """Share of each word shape, and of words that repeat the one before or any earlier one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return {b"(empty)": 1.0}
    terms: Counter = Counter()
    for word, n in Counter(data.translate(CLASSES).split()).items():
        terms[shapes[word]] += n
    found = {term: n / len(words) for term, n in terms.items()}
    found[b"(again)"] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    found[b"(earlier)"] = (1 - len(set(words)) / len(words)) ** 2
    return found


@dataclass
class QualityModel:
    terms: dict[bytes, int]
    projection: np.ndarray  # term, dimension
    vectors: np.ndarray  # labelled text, dimension; of length one
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: list[str | None]) -> np.ndarray:
        """Latent-semantic vector of each text, at length one."""
        shapes, counts = Shapes(), np.zeros((len(texts), len(self.terms)), np.float32)
        for row, text in enumerate(texts):
            for term, share in text_terms(text, shapes).items():
                if term in self.terms:
                    counts[row, self.terms[term]] = np.sqrt(share)
        latent = counts @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pd.Series) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(texts))
        found, k = np.empty(len(texts)), min(self.neighbours, len(self.labels))
        for start in range(0, len(texts), 256):
            cosine = self.embed(texts.iloc[start:start + 256].tolist()) @ self.vectors.T
            nearest = np.argpartition(cosine, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6) ** 8
            found[start:start + 256] = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(found, 0.0, 1.0)


def fit_quality(sample: DataFrame, dimensions: int = 24, neighbours: int = 15, terms: int = 512) -> QualityModel:
    """Fit on (text, label) rows, where label 1 is good; the caller bounds their number.

    With no labelled text at all every score is 1, so that nothing is rejected.
    """
    def described(batches):
        shapes = Shapes()
        for batch in batches:
            found = [text_terms(t, shapes) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "terms": [list(f) for f in found],
                                "shares": [list(f.values()) for f in found]})

    rows = sample.mapInPandas(described, "label int, terms array<binary>, shares array<double>").toArrow().to_pandas()
    common = Counter(bytes(t) for found in rows["terms"] for t in found)
    names = [t for t, _ in sorted(common.items(), key=lambda x: (-x[1], x[0]))[:terms]]
    index = {t: i for i, t in enumerate(names)}
    counts = np.zeros((len(rows), len(names)))
    for row, (found, shares) in enumerate(zip(rows["terms"], rows["shares"], strict=True)):
        for term, share in zip(found, shares, strict=True):
            if bytes(term) in index:
                counts[row, index[bytes(term)]] = np.sqrt(share)
    rarity = np.log((1 + len(rows)) / (1 + np.array([common[t] for t in names]))) + 1
    strength, directions = np.linalg.eigh((counts * rarity).T @ (counts * rarity))
    projection = (rarity[:, None] * directions[:, np.argsort(-strength)[:dimensions]]).astype(np.float32)
    latent = (counts @ projection).astype(np.float32)
    vectors = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return QualityModel(index, projection, vectors, rows["label"].to_numpy(np.float64), neighbours)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text, higher for good ones; null and empty texts are scored alike."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))
    return score(text.cast("string"))
