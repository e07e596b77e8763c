"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.plans.io import write_and_read
from ledgerlens.session import new_run_dir


def stored(df: DataFrame, name: str, rows_per_group: int | None = None) -> DataFrame:
    """Compute ``df`` once, keep it as Parquet below ``spark.checkpoint.dir`` and return the stored rows.

    Later steps read the files, so a lost executor costs only its running tasks. Rows of many megabytes need few
    ``rows_per_group``: a task that writes or reads the table holds a whole row group.
    """
    options = {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    return write_and_read(df, new_run_dir(df.sparkSession, name), options=options)
