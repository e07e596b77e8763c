"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, size: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(text, label) of up to ``size`` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1 are left out. Only the chosen ids, which ``size``
    bounds, are broadcast; the texts themselves are not shuffled.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
              .where("_id is not null and label in (0, 1)").dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(size))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "_id").select("text", "label"), "labelled")
