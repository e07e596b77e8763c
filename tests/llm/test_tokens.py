"""Encoding, alignment of two vocabularies and gap filling, against direct versions. All texts are made up for the tests."""

import hashlib
import os
import re
from collections import Counter
from functools import reduce

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import fill_in_middle, token_alignment
from ledgerlens.llm.byte_symbols import BYTE_SYMBOLS
from ledgerlens.llm.jobs import tokenizer_file
from ledgerlens.llm.ranked_merges import RankedMerges, encode_texts
from ledgerlens.llm.storage import stored
from ledgerlens.llm.word_numbers import WordNumbers

TEXTS = ["", " \n ", "one Two", "one Two", "a ▁ b", "a\r\n b\r  c;\r\nd \x1c e\x1cf  g\t h  ", "ΑΣ İ é 😀 　　x y",
         "<|endoftext|> isn't <|startoftext|>", "   lead", "\rabc", "abc\r ", "antidisestablishüment 123456 \n\n" * 300, "x" * 9_000,
         "wéird ▁ text " * 900]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(i % 9, t) for i, t in enumerate(TEXTS)] + [(None, "one"), (1, None)], docs.schema)
    return docs.unionByName(odd)


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_encoding_equals_the_tokenizer_library(texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in encode_texts(texts.withColumnRenamed("text", "ids"), path, text_col="ids").join(
            texts.where("doc_id > 8"), "doc_id").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    own = RankedMerges(path)
    assert [x.tolist() for x in own.encode([*TEXTS, None])] == \
        [library.encode(t, add_special_tokens=False).ids for t in [*TEXTS, ""]]


def test_forgetting_words_changes_no_ids():
    own = RankedMerges(tokenizer_file("word_bpe_49k.json"))
    first = [x.tolist() for x in own.encode(TEXTS)]
    own.known.limit = 1
    assert [x.tolist() for x in own.encode(TEXTS)] == first
    assert WordNumbers(1).numbers(["b", "a", "b"], lambda new: None).tolist() == [0, 1, 0]


def aligned(text, a_model, b_model, a_bytes, b_bytes):
    """Groups and links of one text by comparing all spans."""
    data = (" " + (text or "")).encode()
    a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
    if not text or any(b"".join(map(table.__getitem__, ids)) != data for ids, table in ((a, a_bytes), (b, b_bytes))):
        return None

    def spans(ids, table):
        return reduce(lambda done, i: [*done, (done[-1][1], done[-1][1] + len(table[i]), i)], ids, [(0, 0, -1)])[1:]
    a, b = spans(a, a_bytes), spans(b, b_bytes)
    links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
    groups, start = [], 0
    for end in sorted({x[1] for x in a} & {x[1] for x in b}):
        groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in (a, b)))
        start = end
    return len(a), len(b), groups, links


def test_alignment_equals_all_spans(spark, texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "RANGE_SIGNS", 700)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    byte_of = {s: b for b, s in enumerate(BYTE_SYMBOLS)}
    a_bytes = {i: bytes(byte_of[s] for s in t) for t, i in a_model.get_vocab(with_added_tokens=False).items()}
    pieces = [b_model.id_to_piece(i) for i in range(b_model.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    some = spark.createDataFrame([r for r in texts.collect() if len(r.text or "") < 2_500 or r.doc_id in range(9)], texts.schema)
    found = [(r.doc_id, aligned(r.text, a_model, b_model, a_bytes, b_bytes)) for r in some.collect()]
    count = Counter(link for _, x in found if x for link in x[3])
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = [(i, x[0], x[1], len(x[2]), len(x[3]), sum(count[k] == most[k[1]] for k in x[3]), sum(count[k] for k in x[3]),
             digest(";".join(x[2]))) if x else (i, 0, 0, 0, 0, 0, 0, "") for i, x in found]
    assert rows(token_alignment.align_tokens(some, *files)) == sorted(want, key=str)


def test_large_rows_are_stored_and_scored_one_by_one(spark):
    """However many blocks a task has, it holds one of them."""
    blocks = spark.createDataFrame([(i, [1, 11, 12 + i], [5, 1, 3]) for i in range(6)], "block long, pairs array<int>, counts array<long>")
    files = stored(blocks.coalesce(1), "large-rows", rows_per_group=1).inputFiles()
    groups = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in files]
    assert sum(g.num_row_groups for g in groups) == sum(g.num_rows for g in groups) == 6
    totals = token_alignment.link_totals(blocks, 10).where("in_block = 3")
    assert sorted(map(tuple, totals.select("pair", "total", "best").collect())) == [(1, 30, 1), (11, 6, 0), (15, 3, 1)]


def test_joining_fragments_is_associative():
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    own = token_alignment.Aligner(*files)
    text = " antidisestablishmentarianism überall 12345"
    tokens, size = own.encode(text), len(text.encode())
    cuts = [0, 2, 3, 9, 10, 20, 21, 33, size]
    parts = [own.fragment(tokens, low, high, i)[0] for i, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    left = reduce(token_alignment.Fragment.join, parts)
    right = reduce(lambda done, part: part.join(done), reversed(parts))
    assert left == right and left.closed


def test_gap_filling_equals_direct_version(texts, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", 3)
    unit = re.compile(fill_in_middle.UNIT)

    def direct(i, text):
        text = text or ""
        units = unit.findall(text)
        digits = digest(f"42:{'' if i is None else i}")
        h = [int(digits[8 * k:8 * k + 8], 16) for k in range(4)]
        start, end = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
        if not text or any(m in text for m in fill_in_middle.MARKERS) or h[2] % 100 >= 50:
            return i, len(units), "plain", None, None, digest(text), digest(text)
        spm = h[3] % 100 < 80
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
        return i, len(units), "spm" if spm else "psm", len(prefix), len(middle), digest(output), digest(text)

    marked = texts.unionByName(texts.selectExpr("doc_id", "concat('a <P> ', text) AS text").limit(20))
    marked = marked.withColumn("form", marked.text)
    assert rows(fill_in_middle.rearranged_digests(marked)) == sorted((direct(r.doc_id, r.text) for r in marked.collect()), key=str)


def test_empty_tables(texts):
    none = texts.where("false")
    assert encode_texts(none, tokenizer_file("word_bpe_49k.json")).isEmpty()
    assert fill_in_middle.rearranged_digests(none).isEmpty()
    assert token_alignment.align_tokens(none, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).isEmpty()
