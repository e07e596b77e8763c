"""Fill-in-the-middle training texts, assembled by a secondary sort.

A model learns to fill gaps from texts whose middle comes last. A keyed hash of
the document's id decides whether a text is rearranged, where its middle begins
and ends, and whether the suffix or the prefix leads.

Each rearranged text is cut into pieces of a few thousand units, keyed by its row
and its place in the output. One shuffle brings a row's pieces together; sorted
within their partition, they stream through a running digest. So no task ever
holds a whole text after the cut, however long it is. Restoring reads only the
output: its markers say which part a piece belongs to, and a second sort of the
same partition puts the parts back in their first order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.streams import batches_of, rows_of, spark_schema

#: A unit is a word with the white space before it, or white space at the end.
UNIT = "[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
#: Percentages of texts that are rearranged, and of those that begin with their suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Units in a piece at most.
PIECE_UNITS = 2_000

LONG, STRING = pa.int64(), pa.string()
DESCRIBED = [("doc_id", LONG), ("n", LONG), ("form", STRING)]
PIECES = [("row", LONG), ("place", LONG), ("piece", STRING), *DESCRIBED]
PARTS = [("prefix_chars", LONG), ("middle_chars", LONG), ("output_sha256", STRING)]
DIGESTED, FINISHED = [*PIECES, *PARTS], [*DESCRIBED, *PARTS, ("restored_sha256", STRING)]


def arrangement(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` with its number of units, its form, and the units after which prefix and middle end.

    ``row`` numbers the rows, so that repeated ids stay apart. A null text counts as empty, a null id as no digits.
    """
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long")

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    first, second = number(0) % (F.col("n") + 1), number(1) % (F.col("n") + 1)
    plain = (F.col("text") == "") | (number(2) % 100 >= REARRANGED)
    for marker in MARKERS:
        plain |= F.col("text").contains(marker)
    return texts.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long")).select(
        "row", "doc_id", "text", "n",
        F.when(plain, "plain").when(number(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form"),
        F.least(first, second).alias("prefix_end"), F.greatest(first, second).alias("middle_end"))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The output's pieces of each text; a part's first piece begins with its marker."""
    unit = re.compile(UNIT)

    def pieces() -> Iterator[tuple]:
        for row, doc_id, text, n, form, prefix_end, middle_end in rows_of(batches):
            ends = [0, *(m.end() for m in unit.finditer(text))]
            parts = {PREFIX: (0, prefix_end), SUFFIX: (middle_end, n), MIDDLE: (prefix_end, middle_end)}
            place = 0
            for marker in (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE):
                start, stop = parts[marker]
                for at in range(start, max(stop, start + 1), PIECE_UNITS):
                    piece = text[ends[at]:ends[min(at + PIECE_UNITS, stop)]] if at < stop else ""
                    yield row, place, marker + piece if at == start else piece, doc_id, n, form
                    place += 1

    yield from batches_of(pieces(), PIECES, 2)


def output_pieces(arranged: DataFrame) -> DataFrame:
    """The rearranged texts in pieces (row, place, piece, ...): read in this order within a partition, they are the output."""
    pieces = arranged.where("form != 'plain'").mapInArrow(_cut, spark_schema(PIECES))
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output; pass its pieces on under their place in the text, after one row that describes the output."""
    split = re.compile("(" + "|".join(MARKERS) + ")")
    order = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

    def pieces() -> Iterator[tuple]:
        for row, group in groupby(rows_of(batches), itemgetter(0)):
            digest, part, sizes = hashlib.sha256(), 0, [0, 0, 0]
            for _, place, piece, doc_id, n, form in group:
                digest.update(piece.encode())
                for text in split.split(piece):
                    if text in order:
                        part = order[text]
                    elif text:
                        sizes[part] += len(text)
                        yield row, (part << 40) + place, text, *[None] * 6
            yield row, -1, None, doc_id, n, form, *sizes[:2], digest.hexdigest()

    yield from batches_of(pieces(), DIGESTED, 2)


def _restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def texts() -> Iterator[tuple]:
        for _, group in groupby(rows_of(batches), itemgetter(0)):
            described = next(group)
            digest = hashlib.sha256()
            for _, _, text, *_ in group:
                digest.update(text.encode())
            yield *described[3:], digest.hexdigest()

    yield from batches_of(texts(), FINISHED)


def rearranged_digests(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its form, the signs in its prefix and middle, and SHA-256 of output and restored text.

    The output of a plain text is the text, and it has no parts. Texts that are null, empty or hold a marker are plain.
    Repeated rows and ids each keep their own row; other columns of ``docs`` are ignored.
    """
    arranged = arrangement(docs, seed, id_col, text_col)
    digested = output_pieces(arranged).mapInArrow(_digest, spark_schema(DIGESTED))
    # a row's pieces are still in one partition, so sorting them again needs no shuffle
    restored = digested.sortWithinPartitions("row", "place").mapInArrow(_restore, spark_schema(FINISHED))
    nothing = F.lit(None).cast("long")
    plain = arranged.where("form = 'plain'").select(
        "doc_id", "n", "form", nothing.alias("prefix_chars"), nothing.alias("middle_chars"),
        F.sha2("text", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
    return plain.unionByName(restored)
