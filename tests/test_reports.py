"""Feed lags, link components, sketch tables, age-model tuning and standardized clusters against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest

from corvid.operators import age_model as AM
from corvid.operators import careers as C
from corvid.plans import link_jobs, sketch_jobs


def test_link_components(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    got = {r.node: (r.component, r.size) for r in link_jobs.link_components(spark, tables_dir).collect()}
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for e in link_jobs.edge_list(spark, tables_dir).collect():
        low, high = sorted((root(e.src), root(e.dst)))
        parent[high] = low
    groups = {}
    for node in parent:
        groups.setdefault(root(node), []).append(node)
    assert got == {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_sketch_tables(spark, data_root, scratch_dir):
    tables_dir = os.path.join(data_root, "odd")
    got = sketch_jobs.sketch_tables_job(spark, tables_dir, scratch_dir).collect()
    valid = {r.line_no for r in sketch_jobs.sketch_validation(spark, tables_dir, f"{scratch_dir}/other").collect() if r.valid}
    want = {}
    for r in sorted(spark.read.parquet(f"{tables_dir}/sketch_lines.parquet").collect(), key=lambda r: r.line_no):
        if r.line_no in valid:
            s = json.loads(r.line)
            stamp = s["timestamp"] if isinstance(s["timestamp"], str) else None
            row = (s["key_id"], s["word"], s["countrycode"], stamp, str(bool(s["recognized"])), str(len(s["drawing"])))
            want.setdefault(s["key_id"], row)
    assert sorted(map(tuple, got), key=repr) == sorted(want.values(), key=repr)
    assert spark.read.parquet(f"{scratch_dir}/shapes").count() == spark.read.parquet(f"{scratch_dir}/shape_stats").count() == len(want)


@pytest.mark.parametrize("players", [range(40), [5, 10]])
def test_held_out_predictions(spark, players):
    rng = np.random.default_rng(3)
    rows = [(int(p), float(rng.uniform(300, 1200)), float(rng.uniform(0.2, 0.6))) for p in players]
    got = AM.held_out_predictions(spark.createDataFrame(rows, "player_id bigint, x double, y double")).collect()
    assert len(got) == 8 * len(rows)
    for r in got:
        other = np.array([(x, y) for p, x, y in rows if p % 5 != r.fold])
        if not len(other):
            assert r.predicted is None and r.rmse is None
            continue
        (mx, my), (sx, sy) = other.mean(axis=0), other.std(axis=0)
        z = ((other[:, 0] - mx) * (other[:, 1] - my)).mean() / sx
        slope = np.sign(z) * max(abs(z) - r.reg * r.l1_share, 0) / (sx * (1 + r.reg * (1 - r.l1_share) / sy))
        assert r.predicted == pytest.approx(my + slope * (r.x - mx), abs=1e-9)
        setting = [(s.y - s.predicted) ** 2 for s in got if (s.reg, s.l1_share) == (r.reg, r.l1_share)]
        assert r.rmse == pytest.approx(np.sqrt(np.mean(setting)), abs=1e-9)


def test_standardized_clusters_settle(spark):
    rng = np.random.default_rng(8)
    rows = [(p, int(rng.integers(1, 40)), int(rng.integers(0, 9)), 0, *map(float, rng.uniform(0, 1, 3))) for p in range(300)]
    careers = spark.createDataFrame(
        rows, "player_id bigint, matches bigint, fouls bigint, own_goals bigint, pass_accuracy double, shot_effectiveness double, rating double"
    )
    features = C.standardized_features(careers)
    points = {r.player_id: np.array(r.features) for r in features.collect()}
    values = np.array(list(points.values()))
    assert np.allclose(values.mean(axis=0), 0) and np.allclose(values.std(axis=0), [1, 1, 0, 1, 1, 1])
    clusters = C.cluster_players(features, width=6).collect()
    centres = {r.cluster: np.mean([points[x.player_id] for x in clusters if x.cluster == r.cluster], axis=0) for r in clusters}
    assert len(centres) == 5
    for r in clusters:
        distances = {c: np.linalg.norm(points[r.player_id] - centre) for c, centre in centres.items()}
        assert distances[r.cluster] <= min(distances.values()) * (1 + 1e-4)
        assert np.allclose(r.centre, centres[r.cluster])
