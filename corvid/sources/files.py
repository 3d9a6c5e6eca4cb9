"""Readers and writers for raw files at the edges of the jobs.

The jobs themselves read Parquet tables (see :mod:`corvid.sources.tables`);
these functions bring raw inputs into the same shapes: JSON-line sketch
files, whitespace-separated link dumps, headed CSV tables, request
documents and live feeds, and write results back out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corvid.operators import graph as G
from corvid.sources.tables import SCHEMAS

SHAPES_SCHEMA = SCHEMAS["shapes"]
SHAPE_STATS_SCHEMA = "key_id string, word string, timestamp string, recognized string, total_strokes string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (line_no, line); ``line_no`` is unique and follows file order."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    """JSON-line sketch files as (line_no, line), the input of the sketch operators."""
    return read_lines(spark, path)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """A whitespace-separated link dump as edges (line_no, src, dst)."""
    return G.parse_edges(read_lines(spark, path))


def read_csv_table(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Headed CSV; columns are matched by header name, types inferred only without a schema."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    declared = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    raw = reader.csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV of sketch identities, all text."""
    return read_csv_table(spark, path, SHAPES_SCHEMA)


def read_shape_stats(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV of per-sketch statistics, all text; values are cast by the operators."""
    return read_csv_table(spark, path, SHAPE_STATS_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """One request document per file as (request_id, submitted_at, body).

    The id is a hash of the file path, so rereading the same files gives the
    same ids; ``submitted_at`` is the file's modification time.
    """
    docs = spark.read.text(path, wholetext=True)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("request_id"),
        F.col("_metadata.file_modification_time").alias("submitted_at"),
        F.col("value").alias("body"),
    )


def read_feed(spark: SparkSession, fmt: str = "text", **options: str) -> DataFrame:
    """An unbounded feed of JSON lines as a stream of (offset, arrived_at, line).

    ``fmt`` is any streaming source whose rows carry the text in ``value``
    (``text``, ``socket``, ``kafka`` with a cast of its value column, ...).
    Sources without an offset column give a null offset; ``arrived_at`` is
    the processing time.
    """
    stream = spark.readStream.format(fmt).options(**options).load()
    value = F.col("value").cast("string")
    offset = F.col("offset").cast("bigint") if "offset" in stream.columns else F.lit(None).cast("bigint")
    return stream.select(offset.alias("offset"), F.current_timestamp().alias("arrived_at"), value.alias("line"))


def append_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one micro-batch as partition ``batch_id`` of the table at ``path``.

    A replayed batch overwrites its own partition, so the table never holds
    a batch twice.
    """
    target = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(target)
    return target


def write_responses(answers: DataFrame, path: str, kind_column: str = "route", text_column: str = "answer") -> str:
    """One JSON document per answer, in a folder per kind (``<kind_column>=<kind>``)."""
    answers.select(kind_column, text_column).write.mode("overwrite").partitionBy(kind_column).text(path)
    return path
