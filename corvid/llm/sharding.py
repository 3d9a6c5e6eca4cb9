"""Cut a corpus into contiguous shards of near-equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.texts import read_documents
from corvid.session import shared_dir


def byte_balanced_shards(docs: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    Documents are laid end to end in id order. A document belongs to the
    shard in whose equal share of all bytes its midpoint lies, so shards are
    contiguous in that order and their sizes differ from the mean by less
    than one document on either side. ``slot`` numbers the documents of a
    shard from 0 without gaps.

    The position of a document is the total of all earlier partitions, from
    one small row per partition, plus a running sum inside its own; no task
    sees more than one partition. The order is written once, so both sums see
    the same partitions even when executors are lost.

    A null text counts as empty; a size is the UTF-8 length plus one, for the
    separator. Null ids come first. Rows with equal ids are ordered by text
    checksum and size; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    order = ["id", "text_crc32", "size"]
    placed = (
        docs.select(
            F.col(id_column).alias("id"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    totals = placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(everything).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    # One offsets row per partition, so the broadcast side has as many rows as Spark has partitions.
    located = (
        placed.withColumn("position", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("row", F.row_number().over(inside) - 1)
        .join(F.broadcast(offsets), "part")
        .select(
            *order,
            (F.col("rows_before") + F.col("row")).alias("row"),
            F.expr(
                f"cast((2 * (bytes_before + position) + size) * {int(n_shards)} div (2 * all_bytes) as int)"
            ).alias("shard"),
        )
    )
    # One row per shard.
    firsts = located.groupBy("shard").agg(F.min("row").alias("first_row"))
    return located.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Place every document in one of ``n_shards`` contiguous shards of near-equal size."""
    shards = byte_balanced_shards(read_documents(spark, tables_dir), n_shards)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
