"""Tokens of two vocabularies side by side, and how often their ids meet in a corpus.

Two tokenizers cut a text at different bytes. Where both end a token, a group of
tokens ends, and inside a group every token is linked with those that it overlaps.

Counting. No token of either vocabulary crosses from a word to the white space
after it, so a text's links are those of its words. Each process encodes a word
once. A block of texts keeps its words as numbers into a table of its own, with
the pairs of ids that they link. Only pairs and their counts are added up over the
corpus, and each block gets back the totals of its own pairs.

Very long texts. Ranges of bytes are encoded by separate tasks. A range may begin
and end inside a word, even inside a group. So it yields a fragment: the tokens up
to its first common end, the groups after it, and the tokens after its last common
end. Joining two neighbours closes the group between them. That is associative, so
fragments are joined in a tree, and only their open ends travel.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_symbols import BYTE_SYMBOLS
from ledgerlens.llm.storage import stored
from ledgerlens.llm.streams import batches_of, rows_of, spark_schema
from ledgerlens.llm.word_numbers import WordNumbers

#: Signs in a range of a very long text, and in the texts of a block.
RANGE_SIGNS, BLOCK_SIGNS = 50_000, 6_000_000
#: Fragments that one task joins, words encoded in one call, and words remembered before the rare ones are forgotten.
FAN_IN, TOGETHER, WORDS = 32, 2_000, 200_000

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it. A carriage return may belong to the word before it.
WORD = re.compile(rf"[{SPACE}]*[^{SPACE}]+(?:\r[{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
#: The pattern by which byte-level vocabularies split a text before they merge.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Both vocabularies encode this start by itself, whatever word comes next.
START = " x"

Tokens = tuple[list[int], list[int]]


class Fragment(NamedTuple):
    """Tokens of a range of bytes: ``first`` is open to the left, ``last`` to the right.

    Without a common end in the range (not ``bounded``) there is only ``first``, open on both sides. ``place`` is the
    range in which ``last`` begins. ``closed`` holds the groups that joining has closed, each with the range it follows.
    """

    first_a: list[int]
    first_b: list[int]
    bounded: bool
    last_a: list[int]
    last_b: list[int]
    place: int
    closed: list[dict]

    def join(self, right: Fragment) -> Fragment:
        """This range and the one after it."""
        a, b = (self.last_a, self.last_b) if self.bounded else (self.first_a, self.first_b)
        a, b = a + right.first_a, b + right.first_b
        seam = [{"after": self.place, "a": a, "b": b}] if self.bounded and right.bounded else []
        closed = self.closed + seam + right.closed
        if not right.bounded:
            return self._replace(closed=closed, **({"last_a": a, "last_b": b} if self.bounded else {"first_a": a, "first_b": b}))
        if not self.bounded:
            return right._replace(first_a=a, first_b=b, closed=closed)
        return right._replace(first_a=self.first_a, first_b=self.first_b, closed=closed)


class Aligner:
    """A byte-level vocabulary file (a) and a SentencePiece model file (b) over the same texts."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte_of = {sign: bytes([b]) for b, sign in enumerate(BYTE_SYMBOLS)}
        ids = {b"".join(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
        self.a = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL, mergeable_ranks=ids, special_tokens={})
        self.a_bytes = sorted(ids, key=ids.__getitem__)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size, self.b_size = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.written = [f"{i}{sign}" for i in range(len(self.a_size)) for sign in ",|"]
        self.written += [f"{i}{sign}" for i in range(len(self.b_size)) for sign in ",;\n"]
        self._forget()

    def _forget(self) -> None:
        self.known = WordNumbers(WORDS)
        self.texts: list[bytes | None] = []
        self.sizes, self.ends, self.links = np.empty((0, 3), np.int32), np.zeros(1, np.int64), np.empty(0, np.int32)

    def encode(self, text: str) -> Tokens | None:
        """Tokens of a text that begins a word; None if either vocabulary does not give back its bytes."""
        data = (START + text).encode()
        a = self.a.encode_ordinary(START + text)
        b = self.b.encode(START[1:] + text)
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return None
        for ids, size in ((a, self.a_size), (b, self.b_size)):
            start = 0
            while start < len(START):
                start += size[ids.pop(0)]
        return a, b

    def groups(self, a: list[int], b: list[int]) -> Iterator[tuple[list[int], list[int], list[int]]]:
        """The groups of tokens that begin and end at the same bytes, each with a number for every pair that overlaps."""
        a_size, b_size, width = self.a_size, self.b_size, len(self.b_size)
        i = j = 0
        while i < len(a):
            first_a, first_b = i, j
            ahead = b_size[b[j]] - a_size[a[i]]  # how far the current token of b reaches beyond that of a
            links = [a[i] * width + b[j]]
            while ahead:
                if ahead > 0:
                    i += 1
                    ahead -= a_size[a[i]]
                else:
                    j += 1
                    ahead += b_size[b[j]]
                links.append(a[i] * width + b[j])
            i, j = i + 1, j + 1
            yield a[first_a:i], b[first_b:j], links

    def _learn(self, words: list[str]) -> None:
        """Add words looked up for the first time: their groups as text, sizes and links."""
        parts = []
        start = 0
        for stop in range(1, len(words) + 1):
            # white space at the end of a text would join that of a word after it
            if stop == len(words) or stop - start == TOGETHER or words[stop - 1][-1].isspace():
                parts += self._aligned(words[start:stop])
                start = stop
        self.texts += chain.from_iterable(p[0] for p in parts)
        self.sizes = np.concatenate([self.sizes, *(p[1] for p in parts)])
        self.ends = np.append(self.ends, len(self.links) + np.cumsum(np.concatenate([p[2] for p in parts])))
        self.links = np.concatenate([self.links, *(p[3] for p in parts)])

    def _aligned(self, words: list[str]) -> list[tuple]:
        """Words encoded as one text: their groups as text, n_a, n_b and n_groups, number of links, and links.

        A word that does not come back from its tokens has the text None and no tokens.
        """
        tokens = self.encode("".join(words))
        if tokens is None:
            if len(words) == 1:
                return [([None], np.zeros((1, 3), np.int32), np.zeros(1, np.int64), np.empty(0, np.int32))]
            half = len(words) // 2
            return self._aligned(words[:half]) + self._aligned(words[half:])
        a, b = (np.array(ids, np.int64) for ids in tokens)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_closes, b_closes = (np.isin(*ends, assume_unique=True) for ends in ((a_end, b_end), (b_end, a_end)))
        word_end = np.cumsum([len(w.encode()) for w in words])
        a_word, b_word = np.searchsorted(word_end, a_end), np.searchsorted(word_end, b_end)
        # each token of a overlaps those of b from the first that ends after its start to the first that ends no earlier
        last = np.searchsorted(b_end, a_end)
        first = np.append(0, (last + a_closes)[:-1])
        n = last - first + 1
        links = np.repeat(a, n) * len(self.b_size) + b[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        sizes = [np.bincount(x, minlength=len(words)) for x in (a_word, b_word, a_word[a_closes])]
        # tokens in order of group and side, each followed by the sign that its place asks for
        group = np.concatenate([2 * (np.cumsum(a_closes) - a_closes), 2 * (np.cumsum(b_closes) - b_closes) + 1])
        ends_word = np.isin(b_end, word_end, assume_unique=True)
        written = np.concatenate([2 * a + a_closes, 2 * len(self.a_size) + 3 * b + b_closes + ends_word])
        text = "".join(map(self.written.__getitem__, written[np.argsort(group, kind="stable")].tolist()))
        return [(text.encode().split(b"\n")[:-1], np.column_stack(sizes).astype(np.int32),
                 np.bincount(a_word, weights=n, minlength=len(words)).astype(np.int64), links.astype(np.int32))]

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """The words of each text as numbers into what is remembered."""
        found = [WORD.findall(t) for t in texts]
        number = self.known.numbers(chain.from_iterable(found), self._learn).astype(np.int32)
        return np.split(number, np.cumsum([len(f) for f in found])[:-1])

    def make_room(self) -> None:
        """Forget rare words when there are too many. Numbers given before are void."""
        if self.known.full():
            frequent = self.known.frequent()
            self._forget()
            self.known.numbers(frequent, self._learn)

    def fragment(self, tokens: Tokens, low: int, high: int, place: int) -> tuple[Fragment, list]:
        """The tokens that end after byte ``low`` and not after ``high``: their fragment, and the groups closed in it."""
        ends = [np.cumsum([size[i] for i in ids]) for ids, size in zip(tokens, (self.a_size, self.b_size), strict=True)]
        a, b = (np.array(ids, np.int64)[(end > low) & (end <= high)].tolist() for ids, end in zip(tokens, ends, strict=True))
        ends = [end[(end > low) & (end <= high)] for end in ends]
        common = np.intersect1d(*ends)
        if not len(common):
            return Fragment(a, b, False, [], [], place, []), []
        (i, j), (k, m) = ([int(np.searchsorted(end, c, "right")) for end in ends] for c in (common[0], common[-1]))
        return Fragment(a[:i], b[:j], True, a[k:], b[m:], place, []), list(self.groups(a[i:k], b[j:m]))


def group_text(groups: Iterable) -> bytes:
    """Groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
    return ";".join([",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups]).encode()


@cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each pair of files and process, so that its remembered words serve later tasks."""
    return Aligner(byte_level, pieces)


LONG, INT, STRING, BOOLEAN = pa.int64(), pa.int32(), pa.string(), pa.bool_()
IDS = pa.list_(INT)
#: ``text`` holds every word that the range of bytes ``low`` to ``high`` touches; its first ``own`` signs are the words
#: that no later range begins with.
RANGES = [("row", LONG), ("place", LONG), ("text", STRING), ("own", LONG), ("low", LONG), ("high", LONG)]
CLOSED = [("row", LONG), ("place", LONG), ("n_groups", LONG), ("n_links", LONG), ("groups", STRING)]
FRAGMENT = [("first_a", IDS), ("first_b", IDS), ("bounded", BOOLEAN), ("last_a", IDS), ("last_b", IDS), ("last_place", LONG),
            ("closed", pa.list_(pa.struct([("after", LONG), ("a", IDS), ("b", IDS)])))]
DIGESTS = [("row", LONG), ("n_groups", LONG), ("n_links", LONG), ("groups_sha256", STRING)]
SIZES = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = [("block", LONG), ("rows", pa.list_(LONG)), *((n, pa.list_(LONG)) for n in SIZES), ("digests", pa.list_(STRING)),
          ("text_words", IDS), ("words", IDS), ("word_links", IDS), ("links", IDS), ("pairs", IDS), ("counts", pa.list_(LONG))]
SCORED = [("row", LONG), *((n, LONG) for n in SIZES), ("groups_sha256", STRING), ("n_best", LONG), ("count_sum", LONG)]


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into ranges of about RANGE_SIGNS signs; a word longer than that is not cut twice."""
    def ranges() -> Iterator[tuple]:
        for row, text in rows_of(batches):
            starts = np.array([m.start() for m in WORD.finditer(text)] + [len(text)])
            cuts = np.arange(RANGE_SIGNS, len(text), RANGE_SIGNS)
            word = np.searchsorted(starts, cuts, "right") - 1
            kept = np.diff(word, prepend=0) > 0
            cuts, word = [0, *cuts[kept].tolist(), len(text)], [0, *word[kept].tolist(), len(starts) - 1]
            for i in range(len(cuts) - 1):
                begin, own, end = starts[word[i]], starts[word[i + 1]], starts[min(word[i + 1] + 1, len(starts) - 1)]
                low = len(text[begin:cuts[i]].encode())
                yield row, i, text[begin:end], int(own - begin), low, low + len(text[cuts[i]:cuts[i + 1]].encode())

    yield from batches_of(ranges(), RANGES, 2)


def _join(key: tuple, table: pa.Table) -> pa.Table:
    """Join neighbouring fragments of one text."""
    parts = sorted(table.to_pylist(), key=itemgetter("place"))
    joined = reduce(Fragment.join, (Fragment(*(p[name] for name, _ in FRAGMENT)) for p in parts))
    values = [key[0].as_py(), key[1].as_py(), *joined]
    schema = pa.schema([("row", LONG), ("place", LONG), *FRAGMENT])
    return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def _seams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups that joining has closed, and those left open at both ends of a text, which are whole."""
    def groups() -> Iterator[tuple]:
        for row, _, first_a, first_b, _, last_a, last_b, last_place, closed in rows_of(batches):
            ends = [{"after": -1, "a": first_a, "b": first_b}, {"after": last_place, "a": last_a, "b": last_b}]
            for g in closed + ends:
                if g["a"]:
                    yield row, 2 * g["after"] + 1, 1, len(g["a"]) + len(g["b"]) - 1, group_text([(g["a"], g["b"])]).decode()

    yield from batches_of(groups(), CLOSED)


def joined_groups(fragments: DataFrame) -> DataFrame:
    """All groups of texts whose ranges are ``fragments``, as rows in order of ``place``: in ranges and between them."""
    within = fragments.where("n_groups > 0").withColumn("place", F.col("place") * 2).select(*(name for name, _ in CLOSED))
    ends = fragments.select("row", "place", *(name for name, _ in FRAGMENT))
    schema = spark_schema([("row", LONG), ("place", LONG), *FRAGMENT])
    last = fragments.agg(F.max("place")).first()[0] or 0
    while last > 0:
        ends = stored(ends.groupBy("row", F.floor(F.col("place") / FAN_IN)).applyInArrow(_join, schema), "fragments")
        last //= FAN_IN
    return within.unionByName(ends.mapInArrow(_seams, spark_schema(CLOSED)))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def texts() -> Iterator[tuple]:
        for row, parts in groupby(rows_of(batches), itemgetter(0)):
            digest, n_groups, n_links = hashlib.sha256(), 0, 0
            for _, _, more, links, groups in parts:
                digest.update((b";" if n_groups else b"") + groups.encode())
                n_groups, n_links = n_groups + more, n_links + links
            yield row, n_groups, n_links, digest.hexdigest()

    yield from batches_of(texts(), DIGESTS)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of so many rows of ``values`` at a time; none give 0."""
    total = np.concatenate([np.zeros((1, values.shape[1]), values.dtype), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _block(found: Aligner, block: int, rows: list[int], numbers: list[np.ndarray]) -> pa.RecordBatch:
    """Texts, given by the numbers of their words, with their words, links and pairs of ids numbered within the block."""
    digests = []
    for i, words in enumerate(numbers):
        parts = list(map(found.texts.__getitem__, words.tolist()))
        if None in parts:
            numbers[i], parts = words[:0], []
        digests.append(hashlib.sha256(b";".join(parts)).hexdigest() if parts else "")
    text_words = np.array([len(n) for n in numbers])
    used, words = np.unique(np.concatenate(numbers), return_inverse=True)
    word_links = found.ends[used + 1] - found.ends[used]
    at = np.repeat(found.ends[used + 1] - np.cumsum(word_links), word_links) + np.arange(word_links.sum())
    pairs, links = np.unique(found.links[at], return_inverse=True)
    times = np.repeat(np.bincount(words, minlength=len(used)), word_links)
    counts = np.bincount(links, weights=times, minlength=len(pairs)).astype(np.int64)
    sizes = _sums(np.column_stack([found.sizes[used], word_links])[words], text_words)
    values = [block, rows, *sizes.T, digests, text_words, words, word_links, links, pairs, counts]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, pa.schema(BLOCKS), strict=True)],
                                      schema=pa.schema(BLOCKS))


def _scored(block: pa.Table, totals: pa.Table) -> pa.Table:
    """The texts of one block, with the corpus totals of their links' pairs."""
    value = {name: block.column(name)[0].values for name in block.schema.names if name != "block"}
    order = np.argsort(totals.column("pair").to_numpy())
    judged = np.column_stack([totals.column(name).to_numpy()[order] for name in ("best", "total")])
    by_word = _sums(judged[value["links"].to_numpy()], value["word_links"].to_numpy())
    by_text = _sums(by_word[value["words"].to_numpy()], value["text_words"].to_numpy())
    return pa.Table.from_arrays([value["rows"], *(value[n] for n in SIZES), value["digests"], *map(pa.array, by_text.T)],
                                schema=pa.schema(SCORED))


def link_totals(blocks: DataFrame, b_size: int) -> DataFrame:
    """For each block, the corpus total of each of its pairs, and whether no pair with the same id of b has more."""
    pairs = blocks.select("block", F.inline(F.arrays_zip("pairs", "counts"))).withColumnRenamed("pairs", "pair")
    totals = stored(pairs.groupBy("pair").agg(F.sum("counts").alias("total"))
                    .withColumn("b_id", F.col("pair") % b_size), "pairs")
    most = totals.groupBy("b_id").agg(F.max("total").alias("most"))
    judged = totals.join(most, "b_id").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    return pairs.select(F.col("block").alias("in_block"), "pair").join(judged, "pair")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    The texts are encoded with a space before them. ``count_sum`` adds, over a text's links, how many links of the
    corpus hold the same two ids; ``n_best`` counts those links whose pair is the most frequent one of its b id, ties
    included. A text that is null, empty, or changed by either vocabulary has no tokens: zeros and an empty digest.
    Repeated rows and ids each keep their own row and count; other columns of ``docs`` are ignored.
    """
    def fragments_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(byte_level, pieces)

        def fragments() -> Iterator[tuple]:
            for row, place, text, _, low, high in rows_of(batches):
                tokens = found.encode(text)
                fragment, groups = found.fragment(tokens or ([], []), low, high, place)
                yield (row, place, len(groups), sum(len(g[2]) for g in groups), group_text(groups).decode(),
                       tokens is not None, *fragment)
        yield from batches_of(fragments(), [*CLOSED, ("lossless", BOOLEAN), *FRAGMENT], 4)

    def blocks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(byte_level, pieces)
        block, rows, numbers, signs = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                texts = some.column("text").to_pylist()
                rows += some.column("row").to_pylist()
                numbers += found.numbers(texts)
                signs += sum(map(len, texts))
                if signs >= BLOCK_SIGNS:
                    yield _block(found, block, rows, numbers)
                    block, rows, numbers, signs = block + 1, [], [], 0
                    found.make_room()
        if rows:
            yield _block(found, block, rows, numbers)
            found.make_room()

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    spaced = texts.where("text != ''").select("row", F.concat(F.lit(" "), "text").alias("text"))
    long = F.length("text") > RANGE_SIGNS
    # the ranges of very long texts are dealt out anew, so that one text keeps many tasks busy
    ranges = stored(spaced.where(long).mapInArrow(_ranges, spark_schema(RANGES)).repartition("row", "place"), "ranges")
    fragments = stored(ranges.mapInArrow(fragments_of, spark_schema([*CLOSED, ("lossless", BOOLEAN), *FRAGMENT])), "fragments")
    changed = fragments.where("not lossless").select("row").distinct()
    digests = (joined_groups(fragments.join(changed, "row", "left_anti")).repartition("row")
               .sortWithinPartitions("row", "place").mapInArrow(_digest, spark_schema(DIGESTS)))

    counted = spaced.where(~long).unionByName(
        ranges.join(changed, "row", "left_anti").select("row", F.expr("substring(text, 1, own)").alias("text")))
    blocks = stored(counted.mapInArrow(blocks_of, spark_schema(BLOCKS)), "blocks", rows_per_group=1)
    totals = link_totals(blocks, len(aligner(byte_level, pieces).b_size))
    # one block at a time: the totals of several would fill a task's memory
    scored = (blocks.drop("pairs", "counts").groupBy("block").cogroup(totals.groupBy("in_block"))
              .applyInArrow(_scored, spark_schema(SCORED)))

    sums = scored.groupBy("row").agg(F.max("groups_sha256").alias("groups_sha256"),
                                     *(F.sum(c).alias(c) for c in (*SIZES, "n_best", "count_sum")))
    joined = digests.select("row", F.struct("n_groups", "n_links", "groups_sha256").alias("joined"))
    zero = F.lit(0).cast("long")
    return texts.select("row", "doc_id").join(sums, "row", "left").join(joined, "row", "left").select(
        "doc_id", F.coalesce("n_a", zero).alias("n_a"), F.coalesce("n_b", zero).alias("n_b"),
        *(F.coalesce(f"joined.{c}", c, zero).alias(c) for c in ("n_groups", "n_links")),
        *(F.coalesce(c, zero).alias(c) for c in ("n_best", "count_sum")),
        F.coalesce("joined.groups_sha256", "groups_sha256", F.lit("")).alias("groups_sha256"))
