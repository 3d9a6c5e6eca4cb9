"""Link-graph operators: edge parsing, adjacency, degrees and PageRank.

Node ids are text, so ``007`` and ``7`` are different nodes. The rounded
PageRank carries every rank as a count of 1e-5 units (``units``), which is
exact because each step rounds to 5 decimals. A step sums contributions in
two levels: an exact integer sum per (destination, source out-degree) and
then one decimal quotient per level-1 group. That keeps the 5th-decimal
tie test exact, and a destination with millions of in-links is folded by
map-side partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.numeric import EXACT, SCALE, from_scaled, ratio, round5_scaled

DAMPING = 0.85
BASE = 0.15  # 1 - damping; ranks are not normalized
BASE_UNITS = 15_000


# ---------------------------------------------------------------- edges


def parse_edges(lines: DataFrame) -> DataFrame:
    """Directed edges (line_no, src, dst) from ``src<whitespace>dst`` lines.

    Lines starting with ``#`` and lines that do not split into exactly two
    whitespace-separated tokens are dropped. Repeats and self-loops stay.
    """
    tokens = F.regexp_extract_all(F.col("line"), F.lit(r"\S+"), F.lit(0))
    return (
        lines.filter(~F.col("line").startswith("#"))
        .select("line_no", tokens.alias("_t"))
        .filter(F.size("_t") == 2)
        .select("line_no", F.col("_t")[0].alias("src"), F.col("_t")[1].alias("dst"))
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs; copies collapse map-side before the shuffle."""
    return edges.select("src", "dst").distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """Per source node: sorted distinct out-neighbours and the out-degree."""
    return (
        distinct_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.array_sort(F.collect_list("dst")).alias("neighbours"))
        .select("node", "neighbours", F.size("neighbours").alias("out_degree"))
    )


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that are a destination but never a source.

    Both sides are de-duplicated first, so a hub's many links collapse
    map-side and the anti-join sees one row per node.
    """
    dsts = edges.select(F.col("dst").alias("node")).distinct()
    srcs = edges.select(F.col("src").alias("node")).distinct()
    return dsts.join(srcs, "node", "left_anti")


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Every node once: rank 1.0 when it is a source, 0.0 when only a destination."""
    flagged = edges.select(F.col("src").alias("node"), F.lit(1).alias("is_src")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("is_src"))
    )
    return flagged.groupBy("node").agg(F.max("is_src").cast("double").alias("rank"))


def initial_rank_units(edges: DataFrame) -> DataFrame:
    """:func:`initial_ranks` as (node, units)."""
    return initial_ranks(edges).select("node", (F.col("rank") * SCALE).cast("bigint").alias("units"))


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges with the out-degree of their source: (src, dst, out_degree)."""
    distinct = distinct_edges(edges)
    degree = distinct.groupBy("src").agg(F.count("*").cast("int").alias("out_degree"))
    return distinct.join(degree, "src")


def node_degrees(edges: DataFrame) -> DataFrame:
    """Distinct in- and out-degree and parsed out-lines (repeats included) per node."""
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    ends = pairs.select(
        F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"), F.col("n").alias("lines")
    ).unionByName(
        pairs.select(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"), F.lit(0).cast("bigint").alias("lines"))
    )
    return ends.groupBy("node").agg(
        F.sum("o").cast("int").alias("out_degree"),
        F.sum("i").cast("int").alias("in_degree"),
        F.sum("lines").cast("bigint").alias("link_lines_out"),
    )


# ---------------------------------------------------------------- rounded PageRank


def _received_exact(weighted: DataFrame, units: DataFrame, keep_old: bool = False) -> DataFrame:
    """Exact received mass per node of ``units`` (node, units).

    Returns (node, received: decimal, in_degree[, old_units]). Nodes of the
    vector without in-links receive 0.
    """
    shares = weighted.join(units.withColumnRenamed("node", "src"), "src").select(
        F.col("dst").alias("node"), "out_degree", "units", F.lit(1).alias("edge"), F.lit(None).cast("bigint").alias("old")
    )
    own = units.select(
        "node",
        F.lit(None).cast("int").alias("out_degree"),
        F.lit(0).cast("bigint").alias("units"),
        F.lit(0).alias("edge"),
        F.col("units").alias("old"),
    )
    level1 = (
        shares.unionByName(own)
        .groupBy("node", "out_degree")
        .agg(
            F.sum(F.col("units").cast("decimal(20,0)")).alias("mass"),
            F.sum("edge").alias("edges"),
            F.max("old").alias("old"),
        )
    )
    share = F.coalesce(ratio(F.col("mass"), F.col("out_degree").cast("bigint") * F.lit(SCALE)), F.lit(0).cast(EXACT))
    aggs = [
        F.sum(share).cast(EXACT).alias("received"),
        F.sum("edges").cast("int").alias("in_degree"),
    ]
    if keep_old:
        aggs.append(F.max("old").alias("old_units"))
    return level1.groupBy("node").agg(*aggs)


def rank_contributions(edges: DataFrame) -> DataFrame:
    """Mass each node receives in one step from the initial ranks, before damping."""
    weighted = weighted_edges(edges)
    received = _received_exact(weighted, initial_rank_units(edges))
    return received.select("node", F.col("received").cast("double").alias("received"), "in_degree")


def pagerank_step_units(weighted: DataFrame, units: DataFrame) -> DataFrame:
    """One rounded step: (node, units, delta) with units = round5(0.15 + 0.85 * S).

    ``delta`` is the absolute change against the input vector in units.
    """
    received = _received_exact(weighted, units, keep_old=True)
    damped = F.lit(str(BASE)).cast("decimal(3,2)") + F.lit(str(DAMPING)).cast("decimal(3,2)") * F.col("received")
    new_units = round5_scaled(damped)
    return received.select(
        "node", new_units.alias("units"), F.abs(new_units - F.col("old_units")).alias("delta")
    )


def ranks_from_units(units: DataFrame) -> DataFrame:
    return units.select("node", from_scaled(F.col("units")).alias("rank"))


def format_rank_line(node: Column, units: Column) -> Column:
    """``node,rank`` with exactly 5 decimals, formed from integer units."""
    whole = F.floor(units / F.lit(SCALE)).cast("bigint")
    frac = F.pmod(units, F.lit(SCALE)).cast("string")
    return F.concat(node, F.lit(","), whole.cast("string"), F.lit("."), F.lpad(frac, 5, "0"))


def write_rank_vector(units: DataFrame, path: str) -> str:
    """Overwrite ``path`` with the text vector, one ``node,rank`` line per node."""
    units.select(format_rank_line(F.col("node"), F.col("units")).alias("value")).write.mode("overwrite").text(path)
    return path


def read_rank_vector(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``node,rank`` text vector back as (node, units), trimming spaces."""
    text = spark.read.text(path).filter(F.trim("value") != "")
    node = F.trim(F.regexp_extract("value", r"^(.*),([^,]*)$", 1))
    rank = F.trim(F.regexp_extract("value", r"^(.*),([^,]*)$", 2)).cast(EXACT)
    return text.select(node.alias("node"), F.round(rank * F.lit(SCALE)).cast("bigint").alias("units"))


def top_ranked(ranks: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest ranks, ties broken by node text; with a 1-based position.

    The limit runs as a top-k inside each partition followed by one merge of
    those candidates, so no task ever sorts the whole vector.
    """
    best = ranks.orderBy(F.col("rank").desc(), F.col("node").asc()).limit(int(k))
    order = Window.orderBy(F.col("rank").desc(), F.col("node").asc())
    return best.select(F.row_number().over(order).cast("int").alias("position"), "node", "rank")


# ---------------------------------------------------------------- unrounded fixed point


def settle_step(weighted: DataFrame, state: DataFrame, quiet: float) -> DataFrame:
    """Let every node whose pending change exceeds ``quiet`` take it up and pass it on.

    ``state`` holds (node, rank, pending). A node adds its pending change to
    its rank and sends the damped change over its links; all others keep
    theirs and send nothing, so only links of moving nodes are shuffled. Returns
    (node, rank, pending, links), the last being the links that reached a node.
    """
    moves = F.col("pending") > F.lit(quiet)
    received = (
        state.filter(moves)
        .select(F.col("node").alias("src"), "pending")
        .join(weighted, "src")
        .groupBy("dst")
        .agg(F.sum(F.lit(DAMPING) * F.col("pending") / F.col("out_degree")).alias("received"), F.count("*").alias("links"))
    )
    taken = F.when(moves, F.col("pending")).otherwise(0.0)
    return state.select("node", "rank", "pending").join(received, F.col("node") == F.col("dst"), "left").select(
        "node",
        (F.col("rank") + taken).alias("rank"),
        (F.col("pending") - taken + F.coalesce("received", F.lit(0.0))).alias("pending"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )
