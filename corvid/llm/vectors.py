"""What the vector operators share: reading embeddings as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Entries of this size or more count as infinite, so that sums of products stay exact in 64 bits.
LARGEST = 2.0**20


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table of a folder of Parquet tables."""
    return spark.read.schema("vec_id bigint, embedding array<float>").parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def whole_vectors(vectors: DataFrame, scale: int, offset: int = 0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, x): each vector as whole numbers ``floor(scale * entry) + offset``.

    Vectors that are null or hold null or non-finite entries take no part,
    nor do those of another length than most (of the longer one on a tie).
    """
    entries = F.col(vector_column)
    finite = vectors.filter(F.forall(entries, lambda c: F.abs(c) < F.lit(LARGEST)))
    length = finite.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform(entries, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + F.lit(offset).cast("bigint"))
    return finite.filter(F.size(entries) == (length["length"] if length else 0)).select(F.col(id_column).alias("id"), whole.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one matrix, a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
