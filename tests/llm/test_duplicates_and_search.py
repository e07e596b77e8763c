"""Near duplicates and searches against brute force on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.components import connected_components
from ledgerlens.llm.exact_search import cell_file, exact_top_k, search_block, upper_bounds
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.vector_duplicates import vector_duplicates


def smallest_reachable(ids, linked):
    labels = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and labels[b] < labels[a]:
                    labels[a], changed = labels[b], True
    return labels


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(spark, percent):
    rng = np.random.default_rng(5)
    texts = {}
    for family in range(6):
        base = [f"w{rng.integers(5_000)}" for _ in range(int(rng.integers(8, 150)))]
        for _ in range(8):
            words = list(base)
            for _ in range(int(rng.integers(0, 5))):
                words[int(rng.integers(len(words)))] = f"w{rng.integers(5_000)}"
            texts[len(texts)] = " ".join(words).upper() if rng.random() < 0.2 else " ".join(words)
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                                  percent=percent).collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in texts.items() for w in [t.lower().split()]}
    expected = smallest_reachable(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.n_shingles == len(sets[i]) and r.kept == (i == expected[i]) for i, r in found.items())


def test_near_duplicates_of_awkward_rows(spark, awkward_docs):
    rows = near_duplicates(awkward_docs).collect()
    assert len(rows) == awkward_docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id} == {
        1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 7), 8: (1, 8)}
    assert [r.component_id for r in rows if r.doc_id is None] == [4]
    assert near_duplicates(awkward_docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 1)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def vector_table(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = [(int(i), (base[i % 40] + rng.normal(scale=0.12, size=16)).tolist(), 0) for i in range(160)]
    rows += [(200 + i, base[0].tolist(), 1) for i in range(5)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] + [1.0] * 15, 0), (304, [], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")


def usable(rows):
    return {r.vec_id: np.array(r.embedding) for r in rows
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}


def test_vector_duplicates_match_all_pairs(spark):
    table = vector_table(spark)
    vectors = {i: v / np.linalg.norm(v) for i, v in usable(table.collect()).items() if v.any()}

    def linked(a, b):
        return a != b and a in vectors and b in vectors and vectors[a] @ vectors[b] >= 0.95
    ids = [r.vec_id for r in table.collect()]
    expected = smallest_reachable(ids, linked)
    for leaf_size in (1_000, 20):  # one leaf, and a forest of small ones
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates(table, leaf_size=leaf_size).collect()}
        assert found == {i: (sum(linked(i, j) for j in ids), expected[i], i == expected[i]) for i in ids}
    assert vector_duplicates(table.limit(0)).count() == 0


def test_vectors_linked_in_a_chain_are_one_group(spark):
    """Neighbours on an arc are 15 degrees apart (cosine 0.966), so only they are linked."""
    order = [1, 3, 4, 2, 9, 5, 8, 6]
    arc = [(i, [float(np.cos(k * np.pi / 12)), float(np.sin(k * np.pi / 12))]) for k, i in enumerate(order)]
    table = spark.createDataFrame(arc, "vec_id long, embedding array<double>")
    for leaf_size in (1_000, 2):  # one leaf, and one cut into chunks
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates(table, leaf_size=leaf_size).collect()}
        assert found == {i: (1 if i in (1, 6) else 2, 1, i == 1) for i in order}


def test_exact_top_k_matches_a_full_scan(spark):
    table = vector_table(spark)
    vectors = {i: np.floor(64 * v) for i, v in usable(table.collect()).items()}
    found = {}
    for r in exact_top_k(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: sorted(((i, int(v @ vectors[q])) for i, v in vectors.items() if i != q),
                               key=lambda x: (-x[1], x[0]))[:7] for q in vectors if q % 20 == 0}
    few = table.where("vec_id < 3")
    assert exact_top_k(few, F.col("vec_id") == 0).count() == 2
    assert exact_top_k(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("length", [1, 1000])
def test_cells_are_compact_and_few_exact_vectors_are_read(length):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6_000, 64))
    vectors *= length / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[10:40] = vectors[7]  # ties
    queries, query_ids = np.floor(64 * vectors[:300]), np.arange(300)
    cells = cell_file(vectors, 64)
    assert cells.dtype == (np.int8 if length == 1 else np.int16)
    exact = queries @ np.floor(64 * vectors).T
    assert (upper_bounds(queries, cells) >= exact).all()
    exact[query_ids, query_ids] = -np.inf
    row, ids, scores, reads = search_block(queries, query_ids, vectors, np.arange(6_000), 20, 64)
    for q in range(300):
        best = np.lexsort([np.arange(6_000), -exact[q]])[:20]
        assert ids[row == q].tolist() == best.tolist() and scores[row == q].tolist() == exact[q, best].tolist()
    assert reads < 0.1 * 300 * 6_000
