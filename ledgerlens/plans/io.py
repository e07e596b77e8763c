"""Writing and reading the tables a plan produces."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Write a new table; fails rather than replace an existing one."""
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None, options: dict | None = None) -> DataFrame:
    """Write ``df`` and return the stored copy, so later stages start from disk."""
    write_table(df, path, partition_by, options=options)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)
