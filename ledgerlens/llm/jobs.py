"""Corpus jobs over the tables of a folder, each a function of (spark, path)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exact_search import exact_top_k
from ledgerlens.llm.fill_in_middle import rearranged_digests
from ledgerlens.llm.labelled import labelled_texts
from ledgerlens.llm.merge_dropout import encode_documents
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.pseudo_likelihood import fit_window_model, score_documents
from ledgerlens.llm.quality import QualityModel, fit_quality, quality_score
from ledgerlens.llm.ranked_merges import encode_texts
from ledgerlens.llm.site_lines import drop_site_boilerplate
from ledgerlens.llm.token_alignment import align_tokens
from ledgerlens.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from ledgerlens.llm.vector_duplicates import vector_duplicates

#: Labelled documents that a classifier is fitted on at most.
TOXICITY_SAMPLE, QUALITY_SAMPLE = 16_000, 8_000
#: Scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their ids, whose labels no classifier sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    labels = read(spark, path, "labels").where(~held_out())
    model = fit_toxicity(labelled_texts(read(spark, path, "documents"), labels, "toxic", TOXICITY_SAMPLE))
    logging.getLogger("ledgerlens").info("toxicity model: %s labelled texts name a group", model.swapped_texts)
    return model


def quality_model(spark: SparkSession, path: str) -> QualityModel:
    labels = read(spark, path, "labels").where(~held_out())
    return fit_quality(labelled_texts(read(spark, path, "documents"), labels, "quality", QUALITY_SAMPLE))


def _scores(docs: DataFrame, score: Column, positive_from: float) -> DataFrame:
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= positive_from).cast("int"))


def embedding_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, to keep one of each."""
    return vector_duplicates(read(spark, path, "embeddings"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document."""
    return _scores(read(spark, path, "documents"), toxicity_score(toxicity_model(spark, path), F.col("text")), TOXIC_FROM)


def site_boilerplate(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_site_boilerplate(read(spark, path, "documents"), dropped_col="n_dropped")


def likelihood_scores(spark: SparkSession, path: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a model of the whole corpus."""
    docs = read(spark, path, "documents")
    return score_documents(docs, fit_window_model(docs))


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    return exact_top_k(read(spark, path, "embeddings"), F.col("vec_id") % 20 == 0)


def document_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 percent."""
    return near_duplicates(read(spark, path, "documents"), percent=85)


def sampled_segmentation(spark: SparkSession, path: str) -> DataFrame:
    """Ids of every document, with a tenth of the merges skipped."""
    return encode_documents(read(spark, path, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return pack_documents(read(spark, path, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document."""
    return _scores(read(spark, path, "documents"), quality_score(quality_model(spark, path), F.col("text")), GOOD_FROM)


def encoded_texts(spark: SparkSession, path: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    return encode_texts(read(spark, path, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def aligned_vocabularies(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokens(read(spark, path, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def gap_filling_texts(spark: SparkSession, path: str) -> DataFrame:
    """Every document rearranged for gap filling, by checksums of the result and of the text restored from it."""
    return rearranged_digests(read(spark, path, "documents"))
