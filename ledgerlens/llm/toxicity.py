"""Toxicity scores from a classifier that ignores which group a text mentions.

The classifier is a logistic regression on words and word beginnings that mark
labelled texts. While it is fitted, every identity term in a labelled text is
swapped for another of its kind, and any change of score is penalised. So the
mere mention of a group moves no score, and neutral texts about it stay clean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

WORD = re.compile(r"\w+")
#: Lengths of word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Terms that may stand for one another in a sentence without changing how toxic it is, in English and three more languages.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"), ("elderly", "young"),
    # German
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"), ("muslimisch", "christlich", "jüdisch"),
    ("schwule", "lesben", "heteros"), ("schwarze", "weiße", "asiaten", "afrikaner", "europäer"),
    ("einwanderer", "einheimische", "flüchtlinge"), ("behinderte", "gehörlose", "blinde"),
    # French
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "bouddhistes", "athées"), ("musulman", "chrétien", "juif"),
    ("homosexuels", "lesbiennes", "hétéros"), ("noirs", "blancs", "asiatiques", "africains", "européens"),
    ("immigrés", "autochtones", "réfugiés"), ("handicapés", "sourds", "aveugles"),
    # Spanish
    ("mujeres", "hombres"), ("mujer", "hombre"), ("chicas", "chicos"),
    ("musulmanes", "cristianos", "judíos", "budistas", "ateos"), ("musulmán", "cristiano", "judío"),
    ("homosexuales", "lesbianas", "heterosexuales"), ("negros", "blancos", "asiáticos", "africanos", "europeos"),
    ("inmigrantes", "nativos", "refugiados"), ("discapacitados", "sordos", "ciegos"),
)


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


class KnownFeatures(dict):
    """Positions of a word's features among those of the model, remembered for the next text."""

    def __init__(self, features: dict[str, int]):
        super().__init__()
        self.features = features

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 400_000:
            self.clear()
        found = self[word] = tuple(self.features[f] for f in word_features(word) if f in self.features)
        return found

    def of(self, words: set[str]) -> list[int]:
        return sorted(set().union(*filter(None, map(self.__getitem__, words))))


@dataclass
class ToxicityModel:
    features: dict[str, int]
    weights: np.ndarray
    bias: float
    swapped_texts: int = 0  # labelled texts with an identity term, on which the penalty acted

    def scores(self, texts: pd.Series) -> np.ndarray:
        known = KnownFeatures(self.features)
        margin = np.array([self.weights[known.of(set(WORD.findall((t or "").lower())))].sum() for t in texts])
        return 1 / (1 + np.exp(-np.clip(margin + self.bias, -30, 30)))


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of either label that hold each feature."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            counts[label].update({f for w in set(WORD.findall(text.lower())) for f in word_features(w)})
    features = list(counts[0] | counts[1])
    for start in range(0, len(features), 50_000):
        some = features[start:start + 50_000]
        yield pd.DataFrame({"feature": some, "toxic": [counts[1][f] for f in some], "clean": [counts[0][f] for f in some]})


def _vocabulary(sample: DataFrame, n_toxic: int, n_clean: int, size: int, least: int, terms: list[str]) -> list[str]:
    """The ``size`` features whose shares among toxic and clean texts differ most for their frequency."""
    counts = sample.mapInPandas(_feature_counts, "feature string, toxic long, clean long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = (F.col("toxic") + F.col("clean")) / F.lit(n_toxic + n_clean)
    gap = F.abs(F.col("toxic") / F.lit(n_toxic) - F.col("clean") / F.lit(n_clean))
    strength = gap / F.sqrt(share * (1 - share) + 1e-4)
    listed = F.col("feature").isin(terms)
    rows = counts.where((F.col("toxic") + F.col("clean") >= least) | listed) \
        .orderBy(F.desc(listed), F.desc(strength), "feature").limit(size).select("feature").collect()
    return [r.feature for r in rows]


def fit_weights(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, n_features: int,
                penalty: float, steps: int = 600, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with adaptive steps.

    ``rows`` and ``swapped`` hold the feature positions of each text before and
    after its identity terms are swapped; ``penalty`` weighs the squared
    difference of their margins.
    """
    def flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
                np.concatenate([*lists, np.empty(0, np.int64)]).astype(np.int64))

    changed = np.array([len(a) != len(b) or (a != b).any() for a, b in zip(rows, swapped, strict=True)], bool)
    row, column = flat(rows)
    pairs = np.flatnonzero(changed)
    row_a, column_a = flat([rows[i] for i in pairs])
    row_b, column_b = flat([swapped[i] for i in pairs])
    weights, bias = np.zeros(n_features), float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    share = np.bincount(column, minlength=n_features) / len(rows)
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(rows)
        slope = np.bincount(column, error[row], n_features) + decay * weights * (share + 1e-3)
        if len(pairs):
            change = (np.bincount(row_a, weights[column_a], len(pairs))
                      - np.bincount(row_b, weights[column_b], len(pairs))) * 2 * penalty / len(pairs)
            slope += np.bincount(column_a, change[row_a], n_features) - np.bincount(column_b, change[row_b], n_features)
        slope = np.append(slope, error.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def fit_toxicity(sample: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 penalty: float = 1.0, vocabulary_size: int = 1_500, least_documents: int = 5) -> ToxicityModel:
    """Fit on (text, label) rows, where label 1 is toxic; the caller bounds their number.

    Without any toxic or any clean text nothing can be learned: every score is
    then the smoothed share of toxic texts, 0.1 for an empty sample.
    """
    counts = dict(sample.groupBy("label").count().collect())
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    if not n_toxic or not n_clean:
        share = (n_toxic + 1) / (n_toxic + n_clean + 10)
        return ToxicityModel({}, np.zeros(0), float(np.log(share / (1 - share))))
    other = {term: group[(i + 1) % len(group)] for group in identity_terms for i, term in enumerate(group)}
    names = _vocabulary(sample, n_toxic, n_clean, vocabulary_size, least_documents, list(other))
    features = {name: i for i, name in enumerate(names)}

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = KnownFeatures(features)
        for batch in batches:
            words = [set(WORD.findall(t.lower())) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "own": [known.of(w) for w in words],
                                "swapped": [known.of({other.get(x, x) for x in w}) for w in words]})

    rows = sample.mapInPandas(positions, "label int, own array<int>, swapped array<int>").toArrow().to_pandas()
    weights, bias = fit_weights(rows["own"].tolist(), rows["swapped"].tolist(), rows["label"].to_numpy(float),
                                len(names), penalty)
    n_swapped = sum(not np.array_equal(a, b) for a, b in zip(rows["own"], rows["swapped"], strict=True))
    return ToxicityModel(features, weights, bias, n_swapped)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text, higher for toxic ones; null and empty texts get the model's base score."""
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))
    return score(text.cast("string"))
