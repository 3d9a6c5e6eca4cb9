"""Link-graph operators on a small hand-built dump and against brute-force solutions."""

from __future__ import annotations

import os
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from corvid.operators import graph as G
from corvid.operators import pagerank as PR
from corvid.plans import link_jobs

LINES = [
    "# crawl header",
    "A\tB",
    "A C",
    "A\tB",
    "B\tC",
    "  C\tA  ",
    "C\tD",
    "X Y Z",
    "",
    "lonely",
]


@pytest.fixture()
def edges(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no bigint, line string")
    return G.parse_edges(lines)


def test_parse_edges_drops_comments_and_malformed(edges):
    got = sorted((r.line_no, r.src, r.dst) for r in edges.collect())
    assert got == [(1, "A", "B"), (2, "A", "C"), (3, "A", "B"), (4, "B", "C"), (5, "C", "A"), (6, "C", "D")]


def test_adjacency_dangling_initial(edges):
    adj = {r.node: (r.neighbours, r.out_degree) for r in G.adjacency(edges).collect()}
    assert adj == {"A": (["B", "C"], 2), "B": (["C"], 1), "C": (["A", "D"], 2)}
    assert [r.node for r in G.dangling_nodes(edges).collect()] == ["D"]
    assert {r.node: r.rank for r in G.initial_ranks(edges).collect()} == {"A": 1.0, "B": 1.0, "C": 1.0, "D": 0.0}


def test_two_rounded_steps(spark, edges, scratch_dir):
    run1 = PR.pagerank(spark, edges, f"{scratch_dir}/state", max_iter=1)
    assert {r.node: r.rank for r in G.ranks_from_units(run1.ranks).collect()} == {"A": 0.575, "B": 0.575, "C": 1.425, "D": 0.575}
    # Every exact value of step 2 is a tie in the sixth decimal and rounds up.
    run2 = PR.pagerank(spark, edges, f"{scratch_dir}/state", max_iter=2)
    assert run2.steps == 2
    got = {r.node: r.rank for r in G.ranks_from_units(run2.ranks).collect()}
    assert got == {"A": 0.75563, "B": 0.39438, "C": 0.88313, "D": 0.75563}


def test_resume_equals_uninterrupted(spark, edges, scratch_dir):
    straight = PR.pagerank(spark, edges, f"{scratch_dir}/a", max_iter=6)
    PR.pagerank(spark, edges, f"{scratch_dir}/b", max_iter=3)
    resumed = PR.pagerank(spark, edges, f"{scratch_dir}/b", max_iter=6)
    assert resumed.steps == straight.steps == 6
    assert sorted(map(tuple, resumed.ranks.select("node", "units").collect())) == sorted(
        map(tuple, straight.ranks.select("node", "units").collect())
    )


def test_tolerance_stops_early(spark, edges, scratch_dir):
    run = PR.pagerank(spark, edges, f"{scratch_dir}/t", max_iter=200, tol=1e-5)
    assert run.steps < 200
    assert run.ranks.agg({"delta": "max"}).first()[0] <= 1
    # A run without a tolerance saved more steps; a run with one still stops at the first settled step.
    PR.pagerank(spark, edges, f"{scratch_dir}/u", max_iter=run.steps + 5)
    again = PR.pagerank(spark, edges, f"{scratch_dir}/u", max_iter=run.steps + 5, tol=1e-5)
    assert again.steps == run.steps
    loose = PR.pagerank(spark, edges, f"{scratch_dir}/u", max_iter=run.steps + 5, tol=0.3)
    fresh = PR.pagerank(spark, edges, f"{scratch_dir}/v", max_iter=run.steps + 5, tol=0.3)
    assert loose.steps == fresh.steps < run.steps


def test_rank_vector_round_trip(spark, edges, scratch_dir):
    units = G.initial_rank_units(edges)
    G.write_rank_vector(units, f"{scratch_dir}/vec")
    text = sorted(r.value for r in spark.read.text(f"{scratch_dir}/vec").collect())
    assert text == ["A,1.00000", "B,1.00000", "C,1.00000", "D,0.00000"]
    back = sorted(map(tuple, G.read_rank_vector(spark, f"{scratch_dir}/vec").collect()))
    assert back == sorted(map(tuple, units.collect()))


def _brute_force_fixed_point(pairs):
    nodes = sorted({n for p in pairs for n in p})
    index = {n: i for i, n in enumerate(nodes)}
    distinct = sorted(set(pairs))
    out = {}
    for s, _ in distinct:
        out[s] = out.get(s, 0) + 1
    m = np.zeros((len(nodes), len(nodes)))
    for s, d in distinct:
        m[index[d], index[s]] += 1.0 / out[s]
    r = np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15))
    return {n: r[index[n]] for n in nodes}


def test_fixed_point_matches_linear_solve(spark):
    rng = np.random.default_rng(7)
    pairs = [(f"n{rng.integers(0, 30)}", f"n{rng.integers(0, 40)}") for _ in range(150)]
    pairs += [("hub", f"n{i}") for i in range(10)] + [(f"n{i}", "hub") for i in range(20)] + [("n1", "n1")]
    lines = spark.createDataFrame([(i, f"{s}\t{d}") for i, (s, d) in enumerate(pairs)], "line_no bigint, line string")
    result = PR.pagerank_fixed_point(spark, G.parse_edges(lines))
    expected = _brute_force_fixed_point(pairs)
    got = {r.node: r.rank for r in result.ranks.collect()}
    assert set(got) == set(expected)
    for node, value in expected.items():
        assert abs(got[node] - value) <= 1e-6 * value
        assert got[node] >= 0.15


def test_settled_nodes_send_nothing(spark):
    # A ring that keeps its mass for long, and a chain of pages that settle at once.
    pairs = [("r1", "r2"), ("r2", "r1")] + [(f"c{i}", f"c{i + 1}") for i in range(300) if i % 3]
    lines = spark.createDataFrame([(i, f"{s}\t{d}") for i, (s, d) in enumerate(pairs)], "line_no bigint, line string")
    result = PR.pagerank_fixed_point(spark, G.parse_edges(lines))
    assert result.links_followed < 3 * len(pairs) < result.iterations * len(pairs)
    rows = result.ranks.collect()
    expected = _brute_force_fixed_point(pairs)
    assert len(rows) == len(expected)
    assert all(abs(r["rank"] - expected[r["node"]]) <= r["bound"] * 1.001 <= 1e-6 * r["rank"] for r in rows)


def test_degrees_and_contributions(spark, edges):
    deg = {r.node: (r.out_degree, r.in_degree, r.link_lines_out) for r in G.node_degrees(edges).collect()}
    assert deg == {"A": (2, 1, 3), "B": (1, 1, 1), "C": (2, 2, 2), "D": (0, 1, 0)}
    got = {r.node: (r.received, r.in_degree) for r in G.rank_contributions(edges).collect()}
    assert got == {"A": (0.5, 1), "B": (0.5, 1), "C": (1.5, 2), "D": (0.5, 1)}


def test_top_ranked(spark, edges):
    ranks = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "node string, rank double")
    assert [tuple(r) for r in G.top_ranked(ranks, 3).collect()] == [(1, "c", 2.0), (2, "a", 1.0), (3, "b", 1.0)]


def _brute_force_rounded(lines, steps):
    """Rounded PageRank in exact rationals: ranks as integer 1e-5 units per step."""
    pairs = []
    for line in lines:
        if line is None or line.startswith("#"):
            continue
        tokens = line.split()
        if len(tokens) == 2:
            pairs.append((tokens[0], tokens[1]))
    distinct = set(pairs)
    out_degree = {}
    for s, _ in distinct:
        out_degree[s] = out_degree.get(s, 0) + 1
    units = {d: 0 for _, d in pairs}
    units.update({s: 100_000 for s, _ in pairs})
    history = []
    for _ in range(steps):
        received = {n: Fraction(0) for n in units}
        for s, d in distinct:
            received[d] += Fraction(units[s], out_degree[s])
        # units = floor(15000 + 0.85 * received + 0.5), half up on the exact value
        units = {n: int((Fraction(15_000) + Fraction(85, 100) * r + Fraction(1, 2)) // 1) for n, r in received.items()}
        history.append(units)
    return history


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rounded_steps_match_exact_rationals(spark, data_root, scale, scratch_dir):
    tables_dir = os.path.join(data_root, scale)
    lines = pd.read_parquet(os.path.join(tables_dir, "link_lines.parquet"), columns=["line"])["line"].tolist()
    expected = _brute_force_rounded(lines, 3)

    one = link_jobs.pagerank_step_job(spark, tables_dir, out_dir=f"{scratch_dir}/step")
    got_one = {r.node: round(r.rank * 100_000) for r in one.collect()}
    assert got_one == expected[0]

    three = link_jobs.pagerank_job(spark, tables_dir, max_iter=3, state_dir=f"{scratch_dir}/steps")
    got_three = {r.node: round(r.rank * 100_000) for r in three.collect()}
    assert got_three == expected[2]
    assert min(got_three.values()) >= 15_000
