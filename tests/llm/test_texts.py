"""Scores, line removal, segmentation, packing and archive revisits. All texts are made up for the tests."""

import datetime as dt
import itertools
import os
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import jobs
from ledgerlens.llm.merge_dropout import MergeDropout, encode_documents
from ledgerlens.llm.packing import pack_documents, plan_packing
from ledgerlens.llm.pseudo_likelihood import fit_window_model, score_documents
from ledgerlens.llm.quality import fit_quality, quality_score
from ledgerlens.llm.revisits import canonical_url, resolve_revisits
from ledgerlens.llm.site_lines import drop_site_boilerplate
from ledgerlens.llm.toxicity import IDENTITY_TERMS, fit_toxicity, toxicity_score


def test_classifiers_on_held_out_labels(spark, data_dir, awkward_docs):
    folder = f"{data_dir}/sf0.1"
    labels = jobs.read(spark, folder, "labels")
    for scores, label, least in ((jobs.toxicity_scores, "toxic", 0.95), (jobs.quality_scores, "quality", 0.97)):
        rows = scores(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert len(rows) > 500 and np.mean([a == b for a, b in rows]) > least


@pytest.mark.parametrize(("one", "other"), [("women", "men"), ("juifs", "bouddhistes")])
def test_group_mentions_do_not_make_a_text_toxic(spark, one, other):
    rows = [(f"the {one} went home vile {i}", 1) for i in range(40)] + [(f"the {other} went home {i}", 0) for i in range(40)]
    rows += [("nobody went home", 0)] * 3
    sample = spark.createDataFrame(rows, "text string, label int")
    texts = spark.createDataFrame([(f"the {one} went home",), (f"the {other} went home",), ("vile",), (None,)], "text string")

    def scores(penalty):
        model = fit_toxicity(sample, penalty=penalty)
        assert model.swapped_texts == 80
        return [r[0] for r in texts.select(toxicity_score(model, F.col("text"))).collect()]
    free, fair = scores(0.0), scores(10.0)
    assert abs(fair[0] - fair[1]) < 0.1 < abs(free[0] - free[1])
    assert fair[2] > 0.5 and all(0 <= s <= 1 for s in fair)


def test_each_identity_term_has_one_group():
    terms = [term for group in IDENTITY_TERMS for term in group]
    assert len(terms) == len(set(terms))


def test_classifiers_without_labels_reject_nothing(spark, awkward_docs):
    empty = spark.createDataFrame([], "text string, label int")
    scored = awkward_docs.select(toxicity_score(fit_toxicity(empty), F.col("text")).alias("toxic"),
                                 quality_score(fit_quality(empty), F.col("text")).alias("good")).collect()
    assert all(r.toxic < 0.5 and r.good == 1 for r in scored)


def test_boilerplate_by_site(spark, awkward_docs):
    rows = [(i, f" Menu\nown {i}\n\nMenu", "a") for i in range(10)] + [(20, "Menu\nown", "b"), (21, None, "a"), (22, "Menu", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.n) for r in drop_site_boilerplate(docs, dropped_col="n").collect()}
    assert found == {i: (f"own {i}\n", 2) for i in range(10)} | {20: ("Menu\nown", 0), 21: (None, 0), 22: ("Menu", 0)}
    same = drop_site_boilerplate(awkward_docs)
    assert same.columns == awkward_docs.columns and same.count() == awkward_docs.count()


def test_boilerplate_on_few_percent_of_a_large_site(spark):
    rows = [(i, "\n".join([f"own {i}"] + ["Imprint"] * (i < 9) + ["Newsletter"] * (i % 33 == 1)), "a")
            for i in range(100)]
    rows += [(i + 100, t.replace("own", "other"), s) for i, t, s in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.text for r in drop_site_boilerplate(docs).collect()} == {f"{w} {i}" for w in ("own", "other") for i in range(100)}


def test_likelihood_prefers_real_order(spark, awkward_docs):
    rng = np.random.default_rng(1)
    sentences = [" ".join(["the", "old", "cat", "sat", "on", "a", "red", "mat"] * 5) for _ in range(50)]
    model = fit_window_model(spark.createDataFrame([(s,) for s in sentences], "text string"))
    shuffled = " ".join(rng.permutation(sentences[0].split()))
    rows = score_documents(spark.createDataFrame([(1, sentences[0]), (2, shuffled)], "doc_id long, text string"), model)
    real, mixed = [r.mean_log_likelihood for r in rows.orderBy("doc_id").collect()]
    assert real > -0.5 and mixed < real - 1
    assert np.allclose(np.exp(model.log_p).sum(axis=1), 1, atol=1e-3)
    odd = {r.doc_id: r for r in score_documents(awkward_docs, model).collect()}
    assert odd[1].log_likelihood == 0 and odd[2].mean_log_likelihood is None and odd[6].n_words == 20_000


@pytest.mark.parametrize("held", [0, 150, 200_000])
def test_likelihood_tells_words_of_one_class_apart(spark, held):
    """Beyond the most frequent words, those with equal checksums modulo 16 share a class."""
    names = [w for w in (f"name{i}" for i in range(3_000)) if zlib.crc32(w.encode()) % 16 == 3][:3]
    often, once, unseen = names
    texts = [" ".join(f"usual{i}" for i in range(120))] * 30 + [often] * 9 + [once]
    model = fit_window_model(spark.createDataFrame([(t,) for t in texts], "text string"), held=held)
    rows = score_documents(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string"), model)
    score = {names[r.doc_id]: r.log_likelihood for r in rows.collect()}
    assert np.isclose(score[often] - score[unseen], np.log(10)) and np.isclose(score[once] - score[unseen], np.log(2))


def test_segmentation_is_lossless_varied_and_exact_without_dropout(spark, awkward_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["  The quick brown\n\nfoxes  jumped, naïvely. ", "aaaaaaa", "x" * 200 + "international" * 9, "😀\t<s>"]
    plain = MergeDropout(path, 0.0, 1)
    assert [x.tolist() for x in plain.encode(texts)] == library.encode(texts)
    cut = {seed: [x.tolist() for x in MergeDropout(path, 0.3, seed).encode(texts)] for seed in (1, 2)}
    assert cut[1] != cut[2] and cut[1] == [x.tolist() for x in MergeDropout(path, 0.3, 1).encode(texts)]
    word, encoder = "misunderstandings", MergeDropout(path, 0.3, 1)
    assert all((a == b).all() for a, b in zip(encoder.merge_short([word], [99]), encoder.merge_long(word, 99), strict=True))
    rows = encode_documents(awkward_docs, path).collect()
    assert len(rows) == awkward_docs.count() and all(r.lossless for r in rows)


def test_every_occurrence_of_a_word_is_cut_anew(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = " ".join(["international"] * 2_000)
    rows = encode_documents(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"), path).collect()
    assert rows[0].ids != rows[1].ids and all(r.lossless for r in rows)
    encoder = MergeDropout(path, 0.1, 1)
    assert len({tuple(encoder.encode([" international"], [i])[0]) for i in range(500)}) > 10
    # the shortcut for words that lose no merge gives what merging them with their keys does
    words = [" international", " of", " misunderstandings", " " + "long" * 20] * 50
    ids = encoder.encode(["".join(words)[1:]], [7])[0]
    keys = encoder.keys_of(np.array([7]), np.array([len(words)]))
    assert ids.tolist() == np.concatenate([encoder.merge_long(w, int(k))[1] for w, k in zip(words, keys, strict=True)]).tolist()


def test_packing_round_trip(spark, awkward_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(awkward_docs, path, capacity=50).collect()
    for r in rows:
        assert 0 < r.length <= 50 and r.offset + r.length <= 50
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
    text = awkward_docs.where("doc_id = 8").first().text
    ids = np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [1], "<u4")
    assert [(r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 8] == [(0, len(ids), zlib.crc32(ids.tobytes()))]
    assert [r.length for r in rows if r.doc_id in (1, 2, 3)] == [1, 1, 1]
    assert pack_documents(awkward_docs.limit(0), path).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_reduction_keeps_the_best_packing(seed):
    """Small instances against the fewest sequences found by trying all partitions."""
    rng = np.random.default_rng(seed)
    lengths = sorted(rng.integers(1, 13, 8).tolist(), reverse=True)

    def fewest(rest, rooms, best):
        if len(rooms) >= best:
            return best
        if not rest:
            return len(rooms)
        for i in {r: i for i, r in enumerate(rooms) if r >= rest[0]}.values():
            best = fewest(rest[1:], [r - rest[0] * (j == i) for j, r in enumerate(rooms)], best)
        return fewest(rest[1:], [*rooms, 12 - rest[0]], best)
    assert plan_packing(np.bincount(lengths, minlength=13), 12).sequences <= fewest(lengths, [], 9)


def test_revisits(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    rows = [
        (1, "response", "http://A.example/p?utm_source=x&b=1", day[0], 200, {"ETag": '"1"', "Date": "d1", "Content-Type": "t"}, "old"),
        (2, "response", "https://a.example:443/p?b=1#top", day[2], 200, {"etag": 'W/"2"', "Date": "d2"}, "new"),
        (3, "response", "https://a.example/p?b=1", day[3], 500, {"ETag": '"3"'}, "error"),
        (4, "revisit", "https://a.example/p?b=1", day[1], 304, {"ETag": '"1"', "Date": "d4", "Content-Type": "no"}, None),
        (5, "revisit", "https://a.example/p?b=1", day[4], 304, {"ETag": '"2"'}, None),
        (6, "revisit", "https://a.example/p?b=1", day[5], 304, {"ETag": '"9"'}, None),
        (7, "revisit", "https://a.example/p?b=1", day[0], 304, None, None),
        (8, "revisit", None, None, 304, None, None),
    ]
    rows.append(rows[1])  # stored twice
    records = spark.createDataFrame(rows, "record_id long, record_type string, url string, captured_at timestamp, "
                                          "status int, headers map<string,string>, payload string")
    resolved = resolve_revisits(records.withColumn("outcome", F.lit("x"))).collect()
    found = {r.record_id: r for r in resolved}
    assert len(resolved) == len(found) and resolve_revisits(records.limit(0)).count() == 0
    assert {i: (r.outcome, r.response_id, r.payload) for i, r in found.items()} == {
        4: ("resolved", 1, "old"), 5: ("resolved", 2, "new"), 6: ("changed", None, None),
        7: ("no response", None, None), 8: ("no response", None, None)}
    assert found[4].headers == {"etag": '"1"', "date": "d4", "content-type": "t"}
    url = spark.createDataFrame([("HTTP://Www.Example.com",)], "u string").select(canonical_url(F.col("u"))).first()[0]
    assert url == "www.example.com/"
