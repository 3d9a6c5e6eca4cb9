"""PageRank loops: the rounded, resumable iteration and the unrounded fixed point.

Both loops keep the edge table persisted and cut the lineage of the rank
vector every step, so a long run neither re-reads the link dump nor grows
its plan. Only scalars (the largest change, the error bound) reach the
Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import graph as G
from corvid.sources import fs

STEP_PREFIX = "step="


def _step_name(i: int) -> str:
    return f"{STEP_PREFIX}{i:06d}"


def completed_steps(spark: SparkSession, state_dir: str) -> list[int]:
    """Step numbers whose saved vector was committed (has a ``_SUCCESS`` marker)."""
    steps = []
    for name in fs.list_dirs(spark, state_dir):
        if name.startswith(STEP_PREFIX) and fs.exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            steps.append(int(name[len(STEP_PREFIX):]))
    return sorted(steps)


@dataclass
class PageRankRun:
    ranks: DataFrame  # node, units, delta
    steps: int


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    state_dir: str,
    max_iter: int = 10,
    tol: float | None = None,
) -> PageRankRun:
    """Repeat the rounded step from the initial ranks, saving every step.

    Step ``i`` is written to ``state_dir/step=i`` as (node, units, delta)
    before step ``i + 1`` starts. A run finds the last committed step and
    continues from it, so a stopped run resumes where it was. The loop ends
    after ``max_iter`` steps, or after the first step whose largest absolute
    change is at most ``tol``.
    """
    done = [s for s in completed_steps(spark, state_dir) if s <= max_iter]
    # Saved steps are contiguous from 1; resume after the last one of that run.
    last = 0
    for s in done:
        if s == last + 1:
            last = s
    # A saved step may already meet the tolerance (an earlier run went on
    # without one): the run ends at the first such step.
    if tol is not None:
        for s in range(1, last + 1):
            saved = spark.read.parquet(f"{state_dir}/{_step_name(s)}")
            if _settled(saved, tol):
                return PageRankRun(saved, s)
    weighted = G.weighted_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    if last == 0:
        current = G.initial_rank_units(edges).withColumn("delta", F.lit(None).cast("bigint"))
    else:
        current = spark.read.parquet(f"{state_dir}/{_step_name(last)}")
    step = last
    while step < max_iter:
        step += 1
        path = f"{state_dir}/{_step_name(step)}"
        G.pagerank_step_units(weighted, current.select("node", "units")).write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        if _settled(current, tol):
            break
    weighted.unpersist()
    return PageRankRun(current, step)


def _settled(vector: DataFrame, tol: float | None) -> bool:
    if tol is None:
        return False
    largest = vector.agg(F.max("delta")).first()[0]
    return largest is not None and largest / G.SCALE <= tol


@dataclass
class FixedPoint:
    ranks: DataFrame  # node, rank, bound
    iterations: int
    links_followed: int


def pagerank_fixed_point(
    spark: SparkSession,
    edges: DataFrame,
    rel_tol: float = 8e-7,
    max_iter: int = 1000,
) -> FixedPoint:
    """Unrounded PageRank r = 0.15 + 0.85 * M r, each rank within ``rel_tol`` of its size.

    Every node starts at 0 with a pending change of 0.15. In each step, nodes
    pass on what is pending and fall silent once that is at most ``e`` * 0.15.
    What is then still missing from the ranks is what pending changes of that
    size would add up to, and a pending 0.15 at every node adds up to the ranks
    themselves. So no rank lacks more than the share ``e`` of its final value.
    The output is the midpoint of that interval, and ``bound`` its half-width.
    """
    share = 2 * rel_tol / (1 + rel_tol)
    quiet = share * G.BASE
    weighted = G.weighted_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    nodes = G.initial_ranks(edges).select("node")
    state = nodes.select("node", F.lit(0.0).alias("rank"), F.lit(G.BASE).alias("pending")).checkpoint()
    links = 0
    for i in range(1, max_iter + 1):
        # The next step reads the state twice, so it is materialized.
        state = G.settle_step(weighted, state, quiet).checkpoint()
        totals = state.agg(F.max("pending").alias("largest"), F.sum("links").alias("links")).first()
        links += totals["links"] or 0
        if (totals["largest"] or 0.0) <= quiet:
            break
    else:
        raise RuntimeError(f"PageRank did not reach relative error {rel_tol} in {max_iter} iterations")
    weighted.unpersist()
    highest = F.col("rank") / F.lit(1 - share)
    ranks = state.select("node", ((F.col("rank") + highest) / 2).alias("rank"), ((highest - F.col("rank")) / 2).alias("bound"))
    return FixedPoint(ranks, i, links)
