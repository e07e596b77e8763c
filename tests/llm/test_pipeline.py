"""The corpus pipeline's stages, one after another. All texts are made up for the tests."""

import corpus_pipeline
from ledgerlens.llm.jobs import read


def test_stages_on_awkward_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    given = read(spark, folder, "documents")
    columns = given.columns
    some = given.where("length(text) > 200").orderBy("doc_id").limit(40)
    # repeated rows, repeated ids with another text, missing ids and texts, and a text without words
    odd = spark.createDataFrame([(9_000_001, None, "en", "s", 0), (9_000_002, "", None, None, None), (9_000_003, " \n ", "en", "s", 3),
                                 (None, "one two three", "en", "s", 13), (None, "one two three", "en", "s", 13)], given.schema)
    docs = some.unionByName(some.limit(5)).unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), given.schema)
        assert docs.columns == columns and {r.doc_id for r in docs.collect()} <= before, name
    kept = docs.where("doc_id is not null")
    assert kept.count() == kept.select("doc_id").distinct().count() > 20
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
    filled: dict = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096


def test_stages_on_an_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    none = read(spark, folder, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).isEmpty(), name
