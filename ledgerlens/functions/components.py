"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.io import write_and_read
from ledgerlens.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Keep ``df`` in the shared folder, so that a lost executor costs only its running tasks."""
    return write_and_read(df, new_run_dir(df.sparkSession, name))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (columns ``a``, ``b``); component is its smallest node.

    Each round merges every node into the first of its neighbours and keeps the
    links between what remains, so the link table shrinks until it is empty.
    "First" alternates between the smallest id, which ends stars at once, and a
    hashed order, which shortens long chains by a constant factor. Links with a
    null end or from a node to itself are ignored; an empty table gives no rows.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        hashed = len(steps) % 2 == 1
        ends = F.array(*[F.struct(F.col(u).alias("node"), F.col(v).alias("to"))
                         for u, v in (("a", "b"), ("b", "a"), ("a", "a"), ("b", "b"))])
        pairs = links.select(F.inline(ends))
        if hashed:
            first = F.min(F.struct(F.xxhash64("to"), F.col("to").alias("to")))["to"]
        else:
            first = F.min("to")
        step = stored(pairs.groupBy("node").agg(first.alias("into")), "merge")
        steps.append(step)
        into = {end: step.select(F.col("node").alias(end), F.col("into").alias(f"{end}_into")) for end in ("a", "b")}
        links = stored(links.join(into["a"], "a").join(into["b"], "b").where("a_into != b_into")
                       .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
                       .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[0]
    for step in steps[1:]:
        labels = (labels.join(step.select(F.col("node").alias("into"), F.col("into").alias("next")), "into", "left")
                  .select("node", F.coalesce("next", "into").alias("into")))
    labels = stored(labels, "labels") if len(steps) > 1 else labels
    smallest = labels.groupBy("into").agg(F.min("node").alias("component"))
    return labels.join(smallest, "into").select("node", "component")
