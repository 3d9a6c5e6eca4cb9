"""Whole jobs over a copy of the small tables: written outputs, reuse and consistency."""

from __future__ import annotations

import os
import shutil

import numpy as np

from corvid.plans import football_jobs as FJ
from corvid.session import job_dir
from corvid.sources.tables import table_path


def _copy_tables(sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "tables")
    os.makedirs(target)
    for name in ("match_events", "matches", "players", "teams"):
        shutil.copy(table_path(sf0001, name), table_path(target, name))
    return target


def test_outputs_follow_their_input_files(spark, sf0001, scratch_dir):
    tables = _copy_tables(sf0001, scratch_dir)
    inputs = (table_path(tables, "match_events"), table_path(tables, "matches"))
    before = job_dir(spark, "player_metrics", tables, inputs)
    assert before == job_dir(spark, "player_metrics", tables, inputs)
    metrics = FJ.player_metrics_job(spark, tables).count()
    assert os.path.exists(f"{before}/chemistry/_SUCCESS")
    # Rewrite one input: its finished outputs no longer apply.
    spark.read.parquet(table_path(tables, "matches")).limit(2).write.mode("overwrite").parquet(f"{scratch_dir}/m2")
    os.remove(table_path(tables, "matches"))
    shutil.copytree(f"{scratch_dir}/m2", table_path(tables, "matches"))
    after = job_dir(spark, "player_metrics", tables, inputs)
    assert after != before
    assert FJ.player_metrics_job(spark, tables).count() == metrics  # same events, fewer records


def test_cluster_queries_share_one_assignment(spark, sf0001):
    clustered = {r.player_id: r for r in FJ.player_clustering_job(spark, sf0001).collect()}
    clusters = FJ.player_clusters(spark, sf0001).collect()
    assert {r.player_id: r.cluster for r in clusters} == {p: r.cluster for p, r in clustered.items()}
    for r in clusters:
        members = [np.array(c.features) for c in clustered.values() if c.cluster == r.cluster]
        assert np.allclose(r.centre, np.mean(members, axis=0))
    summary = {r.cluster: r.players for r in FJ.cluster_summary(spark, sf0001).collect()}
    assert sum(summary.values()) == len(clustered)


def test_match_report_matches_team_totals(spark, sf0001):
    report = FJ.match_report(spark, sf0001).collect()
    totals = {(r.match_id, r.team_id): r for r in FJ.team_match_totals(spark, sf0001).collect()}
    headers = {r.match_id for r in FJ.match_headers(spark, sf0001).collect()}
    assert {r.match_id for r in report} == headers
    for r in report:
        assert r.a_team_id < r.b_team_id
        for side in ("a", "b"):
            t = totals.get((r.match_id, r[f"{side}_team_id"]))
            assert r[f"{side}_passes"] == (t.passes if t else None)
            assert r[f"{side}_goals"] == (t.goals if t else None)


def test_stroke_profile_counts_valid_sketches(spark, sf001):
    from corvid.plans import sketch_jobs

    profile = sketch_jobs.sketch_stroke_profile(spark, sf001).collect()
    valid = {r.line_no for r in sketch_jobs.sketch_validation(spark, sf001).collect() if r.valid}
    records = [r for r in sketch_jobs.sketch_records(spark, sf001).collect() if r.line_no in valid]
    assert sum(r.sketches for r in profile) == len(records)
    cats = {r.n_strokes: r for r in profile if r.word == "cat"}
    for n, row in cats.items():
        group = [r for r in records if r.word == "cat" and r.n_strokes == n]
        assert row.sketches == len(group)
        points = sum(len(s[0]) for r in group for s in r.drawing)
        assert abs(row.mean_points_per_stroke - points / (n * len(group))) < 1e-12


def test_pagerank_convergence_reports_each_step(spark, sf0001):
    from corvid.plans import link_jobs

    steps = link_jobs.pagerank_convergence(spark, sf0001, max_iter=3).collect()
    assert [r.step for r in steps] == [1, 2, 3]
    r0 = {r.node: r.rank for r in link_jobs.initial_ranks(spark, sf0001).collect()}
    r1 = {r.node: r.rank for r in link_jobs.pagerank_job(spark, sf0001, max_iter=1).collect()}
    assert abs(steps[0].max_change - max(abs(r1[n] - r0[n]) for n in r0)) < 1e-9
    assert steps[0].nodes == len(r0)
