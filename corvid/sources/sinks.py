"""Writers shared by the jobs: Parquet tables, headed CSV snapshots, text vectors.

Every writer overwrites its target, so rerunning a job over the same input
replaces its output instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` as Parquet; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrite ``path`` with a headed CSV snapshot.

    ``single_file`` funnels the rows through one task; use it only for
    outputs known to be small.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    return spark.read.parquet(path)


def write_json_documents(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with one JSON document per row."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path
