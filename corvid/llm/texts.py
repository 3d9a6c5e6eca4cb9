"""What the text operators share: reading documents, folds and batch sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Rows and bytes of one Arrow batch: texts of a hundred kilobytes must fit
# in a worker next to what is derived from them.
BATCH_ROWS = "1000"
BATCH_BYTES = str(16 << 20)
# Counts of up to so many values are broadcast; each takes under 100 bytes.
BROADCAST_VALUES = 100_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.schema(DOCUMENTS).parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches that reach Python workers, unless the session already does."""
    for key, default, own in (
        ("spark.sql.execution.arrow.maxRecordsPerBatch", "10000", BATCH_ROWS),
        ("spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1), BATCH_BYTES),
    ):
        if spark.conf.get(key, default) in (default, str(2**63 - 1)):
            spark.conf.set(key, own)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` when divided by ``folds``; false for null ids."""
    crc = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def about(rows: DataFrame, limit: int, id_column: str, per: str | None = None) -> DataFrame:
    """About ``limit`` of ``rows``, or of those of each value of ``per``; all of them where there are fewer.

    Rows are picked by a hash of their id, so the same ids are picked each time.
    """
    counts = rows.groupBy(*([per] if per else [])).agg(F.count("*").alias("all_rows"))
    if per:
        counts = counts.withColumnRenamed(per, "per_value")
        # Rows then stay where they are, however many share a value.
        few = counts.limit(BROADCAST_VALUES + 1).count() <= BROADCAST_VALUES
        rated = rows.join(F.broadcast(counts) if few else counts, F.col(per) == F.col("per_value"))
    else:
        rated = rows.withColumn("all_rows", F.lit(counts.first()["all_rows"]))
    picked = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) * F.col("all_rows") < F.lit(limit * (1 << 30))
    return rated.filter(picked).select(*rows.columns)
