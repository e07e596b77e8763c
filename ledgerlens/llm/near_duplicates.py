"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

1. Every text becomes its set of five-word shingles and a sketch: each of 150
   registers keeps the leading-zero count and ten further bits of the smallest
   hash that fell to it. Registers that a short text leaves empty are filled by
   hashing its shingles again, so any two sets agree in a register with
   probability equal to their Jaccard similarity.
2. Texts with the same set form one class, and only its smallest id goes on.
3. The registers are cut into 30 bands of five. In every bucket of equal bands
   each member is paired with the smallest id only. The similarity estimated
   from the registers, corrected for chance collisions, drops unrelated pairs;
   what remains joins documents into families.
4. Inside a family all sets are compared exactly. A large family is cut into
   chunks that are compared chunk by chunk in separate tasks.

A pair at similarity 0.80 shares no band with probability 7e-6, one at 0.85
with 2e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlens.functions.components import connected_components
from ledgerlens.llm.shingles import WordHashes, mix, shingle_set
from ledgerlens.llm.storage import stored

BANDS, BAND_WIDTH = 30, 5
REGISTERS = BANDS * BAND_WIDTH
MANTISSA_BITS = 10
VALUE_BITS = 48
#: Estimated similarity below which two documents do not belong to one family.
RELATED = 0.25
#: Shingles and documents that one task compares with as many others at most.
CHUNK_SHINGLES, CHUNK_DOCUMENTS = 1_000_000, 1_500


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set: leading zeros and mantissa of each register's smallest hash."""
    unset = np.uint64(2**64 - 1)
    smallest = np.full(REGISTERS, unset)
    done = 0
    while (smallest == unset).any():
        rounds = np.arange(done, done + 1 + 8 * REGISTERS // len(shingles), dtype=np.uint64)[:, None]
        hashes = mix(shingles[None, :] ^ mix(rounds + np.uint64(1)))
        register = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
        value = (rounds << np.uint64(VALUE_BITS)) | (hashes & np.uint64(2**VALUE_BITS - 1))
        np.minimum.at(smallest, register.astype(np.int64).ravel(), value.ravel())
        done += len(rounds)
    fraction, exponent = np.frexp((smallest & np.uint64(2**VALUE_BITS - 1)).astype(np.float64))
    mantissa = np.maximum((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1), 0).astype(np.uint16)
    return (VALUE_BITS - exponent).astype(np.uint16) * np.uint16(2**MANTISSA_BITS) + mantissa


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal registers in the same band."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in registers.reshape(BANDS, BAND_WIDTH).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return keys.view(np.int64)


def estimated_similarity(same: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less those equal by chance.

    Two unrelated minima at rates a and b share leading zeros and mantissa with
    probability about 0.72 * 2**-bits * a*b / (a+b)**2.
    """
    chance = 0.72 * 2.0**-MANTISSA_BITS * n_a * n_b / (n_a + n_b) ** 2
    return (same - chance) / (1 - chance)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingle_set(text, hashes)
            if len(found):
                registers = sketch(found)
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), registers.tobytes(),
                             band_keys(registers)))
            else:
                rows.append((doc_id, 0, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "registers", "bands"]) \
            .astype({"doc_id": "Int64"})


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    left = np.frombuffer(b"".join(a), np.uint16).reshape(-1, REGISTERS)
    right = np.frombuffer(b"".join(b), np.uint16).reshape(-1, REGISTERS)
    return pd.Series(estimated_similarity((left == right).mean(axis=1), n_a.to_numpy(float), n_b.to_numpy(float)))


def linked_labels(sets: list[np.ndarray], percent: int, first: np.ndarray | None = None) -> np.ndarray:
    """For each set, the lowest position that it reaches over links of Jaccard similarity >= percent / 100.

    With ``first`` (a flag per set), only sets on different sides of it are compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    labels = np.arange(len(sets))
    present = np.zeros(len(distinct), np.int32)
    for i in range(len(sets) - 1):
        open_ = labels[i + 1:] != labels[i]
        if first is not None:
            open_ &= first[i + 1:] != first[i]
        if not open_.any():
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        present[own] = 1
        shared = np.add.reduceat(present[codes[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        present[own] = 0
        link = open_ & (100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared))
        if link.any():
            joined = np.unique(np.append(labels[i + 1:][link], labels[i]))
            labels[np.isin(labels, joined)] = joined[0]
    return labels


def _family_links(percent: int):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        found = []
        for _, family in block.groupby("family"):
            family = family.drop_duplicates("doc_id").sort_values("doc_id")
            ids = family["doc_id"].to_numpy()
            across = family["part"].to_numpy() if family["across"].iloc[0] else None
            first = None if across is None else across == across[0]
            labels = linked_labels([shingle_set(t, hashes) for t in family["text"]], percent, first)
            found.append(pd.DataFrame({"a": ids, "b": ids[labels]}))
        links = pd.concat(found)
        return links[links["a"] != links["b"]]
    return links


def _related(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that share a bucket and are similar by their registers."""
    buckets = classes.select("doc_id", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    pairs = buckets.join(heads, "bucket").where("doc_id != head").select("doc_id", "head").distinct()
    sketches = classes.select("doc_id", "registers", "n_shingles")
    heads_of = sketches.select(*[F.col(c).alias(f"head_{c}") for c in sketches.columns])
    return (pairs.join(sketches, "doc_id").join(heads_of, F.col("head") == F.col("head_doc_id"))
            .where(_similarity("registers", "head_registers", "n_shingles", "head_n_shingles") >= RELATED)
            .select(F.col("doc_id").alias("a"), F.col("head").alias("b")))


def _blocks(texts: DataFrame, classes: DataFrame, families: DataFrame) -> DataFrame:
    """Texts of each family, with the key of every task that compares them."""
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")) \
        .join(classes.select("doc_id", "n_shingles"), "doc_id")
    sizes = members.groupBy("family").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES), F.ceil(F.count("*") / CHUNK_DOCUMENTS)).cast("int").alias("parts"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    shared_blocks = 1 + total // CHUNK_SHINGLES
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = members.join(sizes, "family").withColumn("part", part).withColumn("other", F.explode(others))
    small = F.col("parts") == 1
    placed = placed.select(
        "doc_id", "family", "part", (F.col("part") != F.col("other")).alias("across"),
        F.when(small, F.pmod(F.xxhash64("family"), F.lit(shared_blocks))).otherwise(F.col("family")).alias("block"),
        F.when(small, -1).otherwise(F.least("part", "other")).alias("low"),
        F.when(small, -1).otherwise(F.greatest("part", "other")).alias("high"))
    return texts.join(placed, "doc_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest id reachable over links, itself included) and kept (whether the row
    is that document). Null and blank texts have no shingles and link with
    nothing. Other columns of ``docs`` are ignored. Rows that repeat an id are
    returned each; a row without an id joins its copies, but represents no group.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(texts.mapInPandas(
        _sketches, "doc_id long, n_shingles long, set_hash binary, registers binary, bands array<long>"), "sketches")
    same = sketches.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("class_id"))
    same = stored(same, "classes")
    classes = sketches.where("n_shingles > 0").join(
        same.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    families = connected_components(_related(stored(classes, "representatives")))
    blocks = _blocks(texts, sketches.dropDuplicates(["doc_id"]), families)
    links = blocks.groupBy("block", "low", "high").applyInPandas(_family_links(percent), "a long, b long")
    components = connected_components(links)
    component: Column = F.coalesce("component", "class_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(same, "set_hash", "left")
            .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
