"""Exact top-k search by inner product, with blocks of vectors skipped where a bound rules them out."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.texts import small_batches
from corvid.llm.vectors import matrix, read_embeddings, whole_vectors
from corvid.session import shared_dir

# Vectors of a block, and those that are put in order together before they are cut into blocks.
BLOCK = 64
ORDERED = 16_384
# Queries that are broadcast and answered at once.
QUERIES = 8_192
NONE = np.iinfo(np.int64).min
ANSWERS = "query_id bigint, rank int, id bigint, score bigint"


def build_index(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK`` vectors of the frame (id, x), a row each.

    A block holds its ids and vectors, and the largest and smallest value of
    each dimension. Vectors with the same two strongest dimensions come next
    to each other, so that a block's largest values are close to those of its
    vectors.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= ORDERED:
                yield cut(waiting)
                waiting = []
        if sum(map(len, waiting)):
            yield cut(waiting)

    def cut(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([b.column(0).to_numpy(zero_copy_only=False) for b in waiting])
        x = np.concatenate([matrix(b.column(1)) for b in waiting if len(b)]).astype(np.int32)
        signed = np.concatenate([x, -x], axis=1)
        strongest = signed.argmax(1) if x.size else np.zeros(len(x), int)
        if x.size:
            signed[np.arange(len(x)), strongest] = np.iinfo(np.int32).min
        second = signed.argmax(1) if x.size else strongest
        order = np.lexsort((ids, second, strongest))
        parts = [order[a : a + BLOCK] for a in range(0, len(order), BLOCK)]
        columns = [
            [ids[p].tobytes() for p in parts],
            [x[p].tobytes() for p in parts],
            [x[p].max(0).tobytes() for p in parts],
            [x[p].min(0).tobytes() for p in parts],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["ids", "vectors", "high", "low"])

    return vectors.filter("id is not null").mapInArrow(blocks, "ids binary, vectors binary, high binary, low binary")


class Search:
    """The best ``k`` vectors so far of each of some queries."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = query_ids, queries
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.zeros((len(queries), k), np.int64)

    def look(self, ids: list[np.ndarray], vectors: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> None:
        """Go through blocks by falling bound, for each query until the bound is below its k-th score.

        The bound adds up each dimension's extreme value times the query's.
        Each round takes as many blocks as all before it; queries that reach
        the same block in a round are scored together.
        """
        peak = max(int(np.abs(m).max(initial=0)) for m in (high, low)) * int(np.abs(self.queries).max(initial=0)) * max(high.shape[1], 1)
        kind = np.float32 if peak < 2**24 else np.float64 if peak < 2**53 else object
        queries = self.queries.astype(kind)
        bounds = np.maximum(queries, 0) @ high.T.astype(kind) + np.minimum(queries, 0) @ low.T.astype(kind)
        order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        done = 0
        while done < len(ids):
            step = slice(done, max(1, 2 * done))
            rows, places = np.nonzero(bounds[:, step] >= self.scores[:, -1:])
            if not len(rows):
                break
            reached = order[:, step][rows, places]
            by_block = np.argsort(reached, kind="stable")
            rows, reached = rows[by_block], reached[by_block]
            starts = np.flatnonzero(np.diff(reached, prepend=-1))
            for block, some in zip(reached[starts], np.split(rows, starts[1:])):
                self._score(some, queries[some], ids[block], vectors[block].astype(kind))
            done = step.stop

    def _score(self, rows: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = queries @ vectors.T
        hit = (scores >= self.scores[rows, -1:]).any(1)
        rows, scores = rows[hit], scores[hit].astype(np.int64)
        scores[self.query_ids[rows][:, None] == ids] = NONE
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((ids, ~scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.ids[rows] = np.take_along_axis(ids, best, axis=1)


def _answers(index: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """(query_id, rank, id, score) of one set of queries."""
    shared = index.sparkSession.sparkContext.broadcast((query_ids, queries))
    dims = queries.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value, k)
        for batch in batches:
            ids, vectors, high, low = (column.to_pylist() for column in batch.columns)
            if ids:
                found.look(
                    [np.frombuffer(raw, np.int64) for raw in ids],
                    [np.frombuffer(raw, np.int32).reshape(-1, dims) for raw in vectors],
                    *(np.frombuffer(b"".join(rows), np.int32).reshape(-1, dims) for rows in (high, low)),
                )
        rows, places = np.nonzero(found.scores > NONE)
        columns = rows, found.query_ids[rows], found.ids[rows, places], found.scores[rows, places]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "query_id", "id", "score"])

    rows = index.mapInArrow(search, "query bigint, query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` vectors with the largest inner product, exactly.

    Both frames hold (id, x) with equally long arrays of whole numbers. A
    query never finds its own id; ties go to the smaller id; where there are
    fewer vectors, all are returned. Rows without an id take no part.
    Repeated query rows are answered each.

    The vectors are written once as blocks. Queries are broadcast in sets of
    ``QUERIES``, so neither the driver nor a task ever holds more of them, and
    each set's answers are written to the shared folder.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    folder = f"{shared_dir(spark)}/search-{uuid.uuid4().hex}"
    build_index(vectors).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    done = []
    for number, rows in enumerate(batched(queries.filter("id is not null").toLocalIterator(), QUERIES)):
        answers = _answers(index, np.array([r["id"] for r in rows]), np.array([r["x"] for r in rows], np.int64), k)
        answers.write.parquet(path := f"{folder}/answers/{number}")
        done.append(path)
    return spark.read.schema(ANSWERS).parquet(*done) if done else spark.createDataFrame([], ANSWERS)


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The 5 best matches, among all embeddings, of those whose id is divisible by ``every``; entries in steps of 1/256."""
    vectors = whole_vectors(read_embeddings(spark, tables_dir), 256)
    found = nearest(vectors.filter(F.col("id") % every == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
