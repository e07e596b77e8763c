"""Rows that stream through a task as Arrow batches, in their order and never all at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

#: Rows and signs of text in a batch at most.
BATCH_ROWS, BATCH_SIGNS = 10_000, 4_000_000


def spark_schema(fields: list[tuple[str, pa.DataType]]) -> StructType:
    return from_arrow_schema(pa.schema(fields))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one after another."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterable[tuple], fields: list[tuple[str, pa.DataType]], text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches; ``text`` is the place of a column with long text, which makes batches smaller."""
    schema = pa.schema(fields)
    waiting: list[tuple] = []
    signs = 0

    def packed() -> pa.RecordBatch:
        columns = zip(*waiting, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for row in rows:
        waiting.append(row)
        signs += len(row[text] or "") if text is not None else 0
        if len(waiting) >= BATCH_ROWS or signs >= BATCH_SIGNS:
            yield packed()
            waiting, signs = [], 0
    if waiting:
        yield packed()
