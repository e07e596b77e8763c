"""Exact top-k search by inner product with vector-approximation files.

Every integer component is quantised to a cell of one byte, and a scan over the
cells alone bounds each inner product from above. The exact vectors are then read in the
order of their bounds until no unread vector can reach the k-th best score, so
the result is exact while most vectors are never read in full.

Candidates and queries are cut into blocks; each task searches one block of
candidates for one block of queries, and the best k of every query are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import matrix, usable, vector_rows

#: Rows of a block; a task holds one block of each.
CANDIDATE_BLOCK, QUERY_BLOCK = 16_384, 4_096
#: Integer steps in a cell.
CELL = 2
#: Rows of cells that are widened at a time for the scan.
SCAN_ROWS = 4_096


def cell_file(vectors: np.ndarray, scale: int, cell: int = CELL) -> np.ndarray:
    """The cell of every component of floor(scale * x), in the narrowest integers that hold them: one byte for unit vectors."""
    cells = np.floor(np.floor(vectors * scale) / cell)
    greatest = np.abs(cells).max(initial=0)
    for kind in (np.int8, np.int16, np.int32):
        if greatest <= np.iinfo(kind).max:
            return cells.astype(kind)
    return cells


def upper_bounds(queries: np.ndarray, cells: np.ndarray, cell: int = CELL) -> np.ndarray:
    """The greatest inner product that each query can have with any vector of the same cells.

    Single precision serves where no sum of products can leave the integers that it holds exactly.
    """
    greatest = np.abs(queries).sum(axis=1).max(initial=0) * cell * (float(np.abs(cells.astype(np.float64)).max(initial=0)) + 1)
    kind = np.float32 if greatest < 2**24 else np.float64
    # a component lies in [cell * c, cell * c + cell - 1]
    slack = ((cell - 1) * np.maximum(queries, 0).sum(axis=1)).astype(kind)[:, None]
    wide, bounds = (queries * cell).astype(kind), np.empty((len(queries), len(cells)), kind)
    for start in range(0, len(cells), SCAN_ROWS):
        part = slice(start, start + SCAN_ROWS)
        bounds[:, part] = wide @ cells[part].astype(kind).T + slack
    return bounds


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                 scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(query position, vector id, score) of each query's best ``k`` among ``vectors``, its own id left out, and how many
    exact vectors were read for that.

    ``queries`` hold integers, ``vectors`` components as stored. Equal scores go to the smaller id; ``ids`` ascend.
    """
    cells, found, reads = cell_file(vectors, scale), [], 0
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        bound = upper_bounds(queries[part], cells)
        bound[query_ids[part, None] == ids[None, :]] = -np.inf
        open_, read = np.arange(len(bound)), min(len(ids), 4 * k)
        best_so_far = np.full((len(bound), 0), -np.inf), np.zeros((len(bound), 0), ids.dtype)
        while len(open_):
            rest = bound[open_]
            nearest = np.argpartition(-rest, read - 1, axis=1)[:, :read]
            unread = np.take_along_axis(rest, nearest, axis=1) > -np.inf
            reads += int(unread.sum())
            scores = np.einsum("qd,qrd->qr", queries[part][open_], np.floor(vectors[nearest] * scale))
            scores = np.hstack([best_so_far[0], np.where(unread, scores, -np.inf)])
            known = np.hstack([best_so_far[1], ids[nearest]])
            order = np.lexsort([known, -scores], axis=1)[:, :k]
            best, best_ids = np.take_along_axis(scores, order, axis=1), np.take_along_axis(known, order, axis=1)
            np.put_along_axis(rest, nearest, -np.inf, axis=1)
            bound[open_] = rest  # what has been read is not read again
            left = rest.max(axis=1)
            certain = np.isneginf(left) | ((best.shape[1] == k) & (left < best[:, -1]))
            row, column = np.nonzero(np.isfinite(best) & certain[:, None])
            found.append((start + open_[row], best_ids[row, column], best[row, column].astype(np.int64)))
            open_, best_so_far = open_[~certain], (best[~certain], best_ids[~certain])
            read = min(len(ids), 2 * read)
    return *(np.concatenate(x) for x in zip(*found, strict=True)), reads


def _search(k: int, scale: int):
    def search(key: tuple, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("vec_id", kind="stable")
        width = max(map(len, [*queries["vector"], *block["vector"]]))
        wanted = queries["vec_id"].to_numpy()
        row, ids, scores, _ = search_block(np.floor(matrix(queries["vector"], width) * scale), wanted,
                                           matrix(block["vector"], width), block["vec_id"].to_numpy(), k, scale)
        return pd.DataFrame({"query_id": wanted[row], "vec_id": ids, "score": scores})
    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best partners of every vector for which ``is_query`` (a condition on vec_id) holds.

    Components are taken as floor(scale * x), and the score is their integer
    inner product. Returns query_id, rank (from 1), vec_id and score; equal
    scores go to the smaller id, and a query with fewer partners gets them all.
    Vectors that are null or empty, or hold a null or non-finite component, take
    no part, nor do rows without an id; a query id that repeats is searched for once; a shorter vector counts as filled up with
    zeros. Scores are exact while they stay below 2**53.
    """
    rows = vector_rows(vectors, id_col, vector_col).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    wanted = rows.where(is_query).dropDuplicates(["vec_id"])
    n_blocks, n_query_blocks = -(-rows.count() // CANDIDATE_BLOCK) or 1, -(-wanted.count() // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    queries = wanted.withColumn("query_block", block(n_query_blocks)).withColumn("block", every(n_blocks))
    candidates = rows.withColumn("block", block(n_blocks)).withColumn("query_block", every(n_query_blocks))
    best = queries.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block")).applyInPandas(
        _search(k, scale), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
