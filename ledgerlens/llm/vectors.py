"""Reading embedding rows into arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is present, not empty, and all of its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(vectors: Iterable, width: int | None = None) -> np.ndarray:
    """Rows of doubles; a shorter vector counts as filled up with zeros."""
    rows = [np.asarray(v, np.float64) for v in vectors]
    width = max([width or 0, *map(len, rows)])
    if all(len(r) == width for r in rows):
        return np.array(rows).reshape(len(rows), width)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows]).reshape(len(rows), width)


def vector_rows(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of each row; other columns are left out."""
    return df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
