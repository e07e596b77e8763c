"""Near-duplicate embeddings by a forest of random-projection trees with overlapping splits.

A tree halves the vectors at the median of their projections on a random
direction, again and again; vectors close to a split go to both sides. Two
close vectors therefore meet in some leaf of some tree almost surely, and only
vectors of one leaf are compared, exactly.

The splits are fitted on a bounded sample; every vector then passes through all
trees. A pair that meets in several leaves counts in the first of them, so links
are counted without listing pairs; each linked vector passes on the smallest id
that it reaches over the links counted with it. A leaf that stays large, such as a big group
of near copies which no direction can split, is cut into chunks that are
compared in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.components import connected_components
from ledgerlens.llm.storage import stored
from ledgerlens.llm.vectors import matrix, usable, vector_rows


@dataclass
class Forest:
    """Splits of complete binary trees: node k has the children 2k+1 and 2k+2."""

    directions: np.ndarray  # tree, node, component
    medians: np.ndarray  # tree, node
    overlap: float
    depth: int

    def leaves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that each unit vector falls into, numbered across the trees."""
        rows, leaves = [], []
        for tree, (directions, medians) in enumerate(zip(self.directions, self.medians, strict=True)):
            level = {0: np.arange(len(unit))}
            for _ in range(self.depth):
                deeper = {}
                for node, members in level.items():
                    side = unit[members] @ directions[node] - medians[node]
                    deeper[2 * node + 1] = members[side <= self.overlap]
                    deeper[2 * node + 2] = members[side >= -self.overlap]
                level = deeper
            for node, members in level.items():
                rows.append(members)
                leaves.append(np.full(len(members), tree * 2**self.depth + node + 1 - 2**self.depth))
        return np.concatenate(rows), np.concatenate(leaves)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length one; scaled by the largest component first, so that extreme values keep their direction."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_forest(sample: np.ndarray, trees: int, depth: int, overlap: float, seed: int) -> Forest:
    """Random directions, split at the medians of ``sample``."""
    rng = np.random.default_rng(seed)
    nodes = 2**depth - 1
    directions = rng.normal(size=(trees, nodes, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    medians = np.zeros((trees, nodes))
    for tree in range(trees):
        members = {0: sample}
        for node in range(nodes):
            own = members.pop(node)
            side = own @ directions[tree, node]
            medians[tree, node] = np.median(side) if len(side) else 0.0
            members[2 * node + 1], members[2 * node + 2] = (own[side <= medians[tree, node]],
                                                            own[side > medians[tree, node]])
    return Forest(directions, medians, overlap, depth)


def leaf_links(leaf: int, left: pd.DataFrame, right: pd.DataFrame, least_cosine: float) -> np.ndarray:
    """Which pairs of the two sides are linked and meet in no leaf before ``leaf``."""
    width = max(map(len, [*left["vector"], *right["vector"]]))
    cosine = unit_rows(matrix(left["vector"], width)) @ unit_rows(matrix(right["vector"], width)).T
    links = (cosine >= least_cosine) & (left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy()[None, :])
    if not links.any():
        return links
    earlier = np.unique(np.concatenate([*left["leaves"], *right["leaves"]]))
    earlier = earlier[earlier < leaf]

    def passed(side: pd.DataFrame) -> np.ndarray:
        seen = np.zeros((len(side), len(earlier)), np.float32)
        for row, leaves in enumerate(side["leaves"]):
            seen[row, np.searchsorted(earlier, leaves[leaves < leaf])] = 1
        return seen

    return links & (passed(left) @ passed(right).T == 0)


def group_heads(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and every column of ``links``, the smallest id that it reaches over links, its own included.

    ``left`` and ``right`` are the ids of the rows and the columns.
    """
    row_heads, column_heads, back = left.copy(), right.copy(), np.ascontiguousarray(links.T)
    done = ~links.any(axis=1)
    for start in np.flatnonzero(~done):
        if done[start]:
            continue
        in_rows, in_columns, rows = np.zeros(len(left), bool), np.zeros(len(right), bool), np.array([start])
        while len(rows):
            in_rows[rows] = True
            columns = np.flatnonzero(links[rows].any(axis=0) & ~in_columns)
            in_columns[columns] = True
            rows = np.flatnonzero(back[columns].any(axis=0) & ~in_rows)
        row_heads[in_rows] = column_heads[in_columns] = min(left[in_rows].min(), right[in_columns].min())
        done |= in_rows
    return row_heads, column_heads


def _compare(least_cosine: float):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        leaf, parts = int(block["leaf"].iloc[0]), block["part"].to_numpy()
        sides = [block[parts == part].sort_values("vec_id") for part in np.unique(parts)]
        if block["low"].iloc[0] != block["high"].iloc[0]:
            if len(sides) < 2:
                return pd.DataFrame({"vec_id": [], "n_links": [], "linked_to": []})
            pairs = [(sides[0], sides[1], True)]
        else:
            pairs = [(sides[0], sides[0], False)]
        found = []
        for left, right, both in pairs:
            links = leaf_links(leaf, left, right, least_cosine)
            heads = group_heads(links, left["vec_id"].to_numpy(), right["vec_id"].to_numpy())
            for side, other, linked, head in [(left, right, links, heads[0]), (right, left, links.T, heads[1])][:1 + both]:
                found.append(pd.DataFrame({
                    "vec_id": side["vec_id"].to_numpy(), "n_links": linked @ other["copies"].to_numpy(),
                    "linked_to": head})[linked.any(axis=1)])
        return pd.concat(found)
    return compare


def vector_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      least_cosine: float = 0.95, trees: int = 8, leaf_size: int = 1_000, sample_size: int = 20_000,
                      seed: int = 1) -> DataFrame:
    """Link vectors whose cosine is ``least_cosine`` or more, and group them.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors
    linked directly), component_id (the smallest id reachable over links, itself
    included) and kept (whether the row is that vector). A vector that is null,
    empty or all zeros, or has a null or non-finite component, links with
    nothing; one shorter than others counts as filled up with zeros. Other
    columns are ignored.

    ``sample_size`` bounds the vectors that the splits are fitted on. Equal
    vectors are compared once and counted as often as they occur.
    """
    rows = vector_rows(vectors, id_col, vector_col)
    valid = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    classes = stored(valid.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                     .where("vec_id is not null"), "vectors")
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("vector").toArrow().to_pandas()
    if sample.empty:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    width = classes.agg(F.max(F.size("vector"))).first()[0]
    fitted = unit_rows(matrix(sample["vector"], width))
    overlap = 0.5 * np.sqrt(max(0.0, 2 - 2 * least_cosine) / width)
    depth = ceil(log(max(1.0, classes.count() / leaf_size)) / log(1.75))
    depth = max(0, min(depth, int(np.log2(max(1, len(fitted) / 8)))))
    forest = vectors.sparkSession.sparkContext.broadcast(fit_forest(fitted, trees, depth, overlap, seed))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, leaf = forest.value.leaves(unit_rows(matrix(batch["vector"], width)))
            order = np.lexsort([leaf, row])
            ends = np.searchsorted(row[order], np.arange(1, len(batch)))
            yield batch.assign(leaves=np.split(leaf[order], ends))

    placed = stored(classes.mapInPandas(place, f"{classes._jdf.schema().toDDL()}, leaves array<long>"), "leaves")
    in_leaves = placed.withColumn("leaf", F.explode("leaves"))
    sizes = in_leaves.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * leaf_size)).cast("int").alias("parts"))
    blocks = (in_leaves.join(sizes, "leaf")
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("leaf", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "vec_id", "copies", "vector", "leaves"))
    links = stored(blocks.groupBy("leaf", "low", "high").applyInPandas(
        _compare(least_cosine), "vec_id long, n_links long, linked_to long"), "links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("linked"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    found = (classes.join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(found, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
