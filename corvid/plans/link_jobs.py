"""Link-graph jobs over a folder holding the ``link_lines`` dump.

Written outputs (adjacency table, rank vectors, per-step PageRank state)
live below the shared folder named by ``spark.checkpoint.dir``, one folder
per job and input, so a rerun overwrites and a stopped PageRank resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import graph as G
from corvid.operators import pagerank as PR
from corvid.operators.components import connected_components
from corvid.session import job_dir
from corvid.sources.sinks import write_table
from corvid.sources.tables import read_table, table_path


def _dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_dir(spark, job, tables_dir, (table_path(tables_dir, "link_lines"),))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.parse_edges(read_table(spark, tables_dir, "link_lines"))


def edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges parsed from the dump, one per well-formed line."""
    return _edges(spark, tables_dir)


def dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes that receive links but never link out."""
    return G.dangling_nodes(_edges(spark, tables_dir))


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting vector: sources at 1, dangling nodes at 0."""
    return G.initial_ranks(_edges(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in- and out-degree and parsed out-lines per node."""
    return G.node_degrees(_edges(spark, tables_dir))


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected part of every node: its smallest node and its number of nodes."""
    parts = connected_components(_edges(spark, tables_dir), "src", "dst").persist()
    sizes = parts.groupBy("component").agg(F.count("*").alias("size"))
    return parts.join(sizes, "component").select("node", "component", "size")


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass each node receives in the first step, before damping."""
    return G.rank_contributions(_edges(spark, tables_dir))


def link_adjacency_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write sorted adjacency lists and the initial ``node,rank`` vector; return the lists."""
    out = out_dir or _dir(spark, "link_adjacency", tables_dir)
    edges = _edges(spark, tables_dir)
    write_table(G.adjacency(edges), f"{out}/adjacency")
    G.write_rank_vector(G.initial_rank_units(edges), f"{out}/ranks_0")
    return spark.read.parquet(f"{out}/adjacency")


def pagerank_step_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One rounded step from the saved initial vector; writes and returns the next vector."""
    out = out_dir or _dir(spark, "link_adjacency", tables_dir)
    link_adjacency_job(spark, tables_dir, out)
    start = G.read_rank_vector(spark, f"{out}/ranks_0")
    weighted = G.weighted_edges(_edges(spark, tables_dir))
    G.write_rank_vector(G.pagerank_step_units(weighted, start), f"{out}/ranks_1")
    return G.ranks_from_units(G.read_rank_vector(spark, f"{out}/ranks_1"))


def pagerank_job(
    spark: SparkSession,
    tables_dir: str,
    max_iter: int = 10,
    tol: float | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Rounded PageRank for ``max_iter`` steps or until the largest change is at most ``tol``.

    Every step is saved under ``state_dir``; a rerun resumes from the last
    saved step. The final vector is also written as ``node,rank`` text.
    """
    base = _dir(spark, "pagerank", tables_dir)
    state = state_dir or f"{base}/steps"
    run = PR.pagerank(spark, _edges(spark, tables_dir), state, max_iter=max_iter, tol=tol)
    final = f"{base}/final_vector" if state_dir is None else f"{state_dir.rstrip('/')}_final"
    G.write_rank_vector(run.ranks, final)
    return G.ranks_from_units(run.ranks).withColumn("steps", F.lit(run.steps).cast("int"))


def pagerank_convergence(spark: SparkSession, tables_dir: str, max_iter: int = 10) -> DataFrame:
    """Per rounded PageRank step: the largest rank change and how many nodes moved.

    Reads the steps the PageRank job saved (running it first), to choose
    ``max_iter`` and ``tol`` from data.
    """
    pagerank_job(spark, tables_dir, max_iter=max_iter)
    steps = spark.read.parquet(f"{_dir(spark, 'pagerank', tables_dir)}/steps")
    return (
        steps.filter(F.col("step") <= max_iter)
        .groupBy(F.col("step").cast("int").alias("step"))
        .agg(
            (F.max("delta") / F.lit(G.SCALE)).alias("max_change"),
            F.count_if(F.col("delta") > 0).alias("nodes_changed"),
            F.count("*").alias("nodes"),
        )
        .orderBy("step")
    )


def top_ranked_nodes(spark: SparkSession, tables_dir: str, steps: int = 10, k: int = 100) -> DataFrame:
    """The ``k`` best nodes after ``steps`` rounded PageRank steps."""
    ranks = pagerank_job(spark, tables_dir, max_iter=steps)
    return G.top_ranked(ranks.select("node", "rank"), k)


def pagerank_fixed_point(spark: SparkSession, tables_dir: str, rel_tol: float = 8e-7) -> DataFrame:
    """Unrounded PageRank fixed point, each rank within ``rel_tol`` relative error."""
    result = PR.pagerank_fixed_point(spark, _edges(spark, tables_dir), rel_tol=rel_tol)
    return result.ranks.select("node", "rank")


# Expected-result SQL (DuckDB) for the edge parser and the degree tables.
EDGES_SQL = """
WITH t AS (
  SELECT line_no, regexp_extract_all(line, '\\S+') AS tok FROM link_lines WHERE NOT starts_with(line, '#')
)
SELECT line_no, tok[1] AS src, tok[2] AS dst FROM t WHERE len(tok) = 2
"""

DANGLING_NODES_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT DISTINCT dst AS node FROM e WHERE dst NOT IN (SELECT src FROM e)
"""

INITIAL_RANKS_SQL = f"""
WITH e AS ({EDGES_SQL}),
n AS (SELECT src AS node, 1 AS s FROM e UNION ALL SELECT dst, 0 FROM e)
SELECT node, CAST(MAX(s) AS DOUBLE) AS rank FROM n GROUP BY node
"""

NODE_DEGREES_SQL = f"""
WITH e AS ({EDGES_SQL}),
n AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT n.node,
  CAST((SELECT COUNT(DISTINCT dst) FROM e WHERE e.src = n.node) AS INTEGER) AS out_degree,
  CAST((SELECT COUNT(DISTINCT src) FROM e WHERE e.dst = n.node) AS INTEGER) AS in_degree,
  (SELECT COUNT(*) FROM e WHERE e.src = n.node) AS link_lines_out
FROM n
"""
