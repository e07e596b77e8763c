"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. The first four return the columns
of ``documents``; the last returns the place of every piece in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import jobs
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import quality_score
from ledgerlens.llm.site_lines import drop_site_boilerplate
from ledgerlens.llm.storage import stored
from ledgerlens.llm.toxicity import toxicity_score


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic. Empty texts are scored too, by their lack of any sign."""
    return docs.where(toxicity_score(jobs.toxicity_model(spark, sf_dir), F.col("text")) < jobs.TOXIC_FROM)


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as poor."""
    return docs.where(quality_score(jobs.quality_model(spark, sf_dir), F.col("text")) >= jobs.GOOD_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats on more than a hundredth of its pages; every document stays."""
    cleaned = drop_site_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, at a similarity of 0.8.

    A row that repeats an id is dropped; rows without an id all stay.
    """
    repeated = near_duplicates(docs).where("not kept").select("doc_id").where("doc_id is not null")
    unique = docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return unique.unionByName(docs.where("doc_id is null")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("quality", reject_poor),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
