"""Ratings, chemistry, clusters, cold start and the age model against brute-force Python."""

from __future__ import annotations

import math
from decimal import ROUND_FLOOR, Decimal
from fractions import Fraction

import numpy as np
import pytest

from corvid.operators import age_model as AM
from corvid.operators import careers as C
from corvid.operators import chemistry as CH
from corvid.operators import ratings as R
from corvid.plans import football_jobs as FJ


def _round5(x: Fraction) -> Fraction:
    return Fraction(math.floor(x * 100000 + Fraction(1, 2)), 100000)


@pytest.fixture(scope="module")
def metrics(spark, data_root):
    return FJ.metrics_frame(spark, f"{data_root}/sf0.01").persist()


def _brute_running(rows):
    expected = {}
    careers = {}
    for r in rows:
        careers.setdefault(r.player_id, []).append(r)
    for pid, career in careers.items():
        rating = Fraction(1, 2)
        for r in sorted(career, key=lambda x: (x.match_id, x.team_id)):
            rating = _round5((rating + Fraction(Decimal(repr(r.performance)))) / 2)
            expected[(r.match_id, pid, r.team_id)] = float(rating)
    return expected


@pytest.mark.parametrize("block_bits", [R.BLOCK_BITS, 2])
def test_running_ratings_fold(metrics, block_bits):
    rows = metrics.select("match_id", "player_id", "team_id", "performance").collect()
    got = {(r.match_id, r.player_id, r.team_id): r.rating for r in R.running_ratings(metrics, block_bits).collect()}
    assert got == _brute_running(rows)


def test_running_ratings_split_long_careers(spark):
    rng = np.random.default_rng(11)
    rows = [(m, 0, 1 + m % 2, 0.0) for m in range(400)]  # a player whose performance is always 0
    rows += [(m, 7, 3, float(round(rng.uniform(-0.3, 1.1), 6))) for m in range(300)]
    rows += [(m, 8, 3, 0.64375) for m in range(0, 300, 3)]  # ties in the sixth decimal
    metrics = spark.createDataFrame(rows, "match_id bigint, player_id bigint, team_id bigint, performance double")
    got = {(r.match_id, r.player_id, r.team_id): r.rating for r in R.running_ratings(metrics, block_bits=5).collect()}
    want = _brute_running(metrics.collect())
    assert got == want


def test_running_ratings_of_a_very_long_career_and_short_blocks(spark):
    rng = np.random.default_rng(5)
    rows = [(m, 0, 1, float(round(rng.uniform(-2, 6), 5))) for m in range(5_000)]
    gaps = [*range(40), 600, 601, 602, *range(1_100, 1_200)]  # three matches alone in the middle block
    rows += [(m, 5, 2, float(round(rng.choice([0.0, 0.5, 0.50001]), 5))) for m in gaps]
    rows += [(3, 6, 2, 0.8)]
    metrics = spark.createDataFrame(rows, "match_id bigint, player_id bigint, team_id bigint, performance double")
    got = {(r.match_id, r.player_id, r.team_id): r.rating for r in R.running_ratings(metrics).collect()}
    assert got == _brute_running(metrics.collect())


@pytest.mark.parametrize("block_bits", [R.BLOCK_BITS, 1])
def test_form_windows(spark, block_bits):
    performances = [0.8, 0.2, 0.6, 0.4, 0.5, 0.1]
    rows = [(10 * m, 4, 1, p) for m, p in enumerate(performances)] + [(5, 9, 1, 0.3)]
    metrics = spark.createDataFrame(rows, "match_id bigint, player_id bigint, team_id bigint, performance double")
    got = R.form_windows(metrics, block_bits=block_bits).orderBy("player_id", "match_id").collect()
    assert [round(r.form, 5) for r in got] == [0.8, 0.5, 0.53333, 0.5, 0.5, 0.36, 0.3]
    assert [r.window_matches for r in got] == [1, 2, 3, 4, 5, 5, 1]


def test_chemistry_aggregates(metrics):
    chem = CH.match_chemistry(R.match_ratings(metrics)).persist()
    rows = chem.collect()
    per_match = {}
    for r in rows:
        per_match.setdefault(r.match_id, set()).update((r.player1, r.player2))
        assert r.player1 < r.player2 and r.player1 != 0
    for mid, players in per_match.items():
        n = len(players)
        assert sum(1 for r in rows if r.match_id == mid) == n * (n - 1) // 2
    pairs = {}
    for r in rows:
        pairs.setdefault((r.player1, r.player2), []).append(r.coef)
    got = {(r.player1, r.player2): (r.coef, r.matches) for r in CH.pair_chemistry(chem).collect()}
    assert set(got) == set(pairs)
    for k, coefs in pairs.items():
        assert got[k][1] == len(coefs) and abs(got[k][0] - sum(coefs) / len(coefs)) < 1e-12


@pytest.fixture(scope="module")
def clustered(spark, metrics):
    finals = R.final_ratings(R.match_ratings(metrics))
    rated = C.career_ratings(C.career_totals(metrics), finals).persist()
    features = C.player_features(rated).persist()
    clusters = C.cluster_players(features).persist()
    pairs = CH.pair_chemistry(CH.match_chemistry(R.match_ratings(metrics))).persist()
    return rated, features, clusters, pairs


def test_clusters_are_a_kmeans_local_optimum(clustered):
    _, features, clusters, _ = clustered
    feats = {r.player_id: np.array(r.features) for r in features.collect()}
    rows = clusters.collect()
    members = {}
    for r in rows:
        members.setdefault(r.cluster, []).append(r.player_id)
    assert 1 <= len(members) <= 5 and all(members.values())
    centres = {c: np.mean([feats[p] for p in ps], axis=0) for c, ps in members.items()}
    for r in rows:
        assert np.allclose(r.centre, centres[r.cluster], rtol=1e-9)
        own = np.linalg.norm(feats[r.player_id] - centres[r.cluster])
        best = min(np.linalg.norm(feats[r.player_id] - c) for c in centres.values())
        assert own <= best * (1 + 1e-4) + 1e-9


def test_cold_start_given_clusters(clustered):
    rated, _, clusters, pairs = clustered
    cluster_of = {r.player_id: r.cluster for r in clusters.collect()}
    info = {r.player_id: r for r in rated.collect()}
    pair_rows = pairs.collect()
    got = {r.player_id: r for r in C.cold_start(rated, pairs, clusters).collect()}
    assert set(got) == set(info)
    for pid, row in got.items():
        cold = info[pid].matches < 5
        assert row.cold_start == cold
        if cold:
            mates = [info[p].rating for p in info if cluster_of[p] == cluster_of[pid]]
            same = [p.coef for p in pair_rows if pid in (p.player1, p.player2)
                    and cluster_of[p.player2 if p.player1 == pid else p.player1] == cluster_of[pid]]
            assert abs(row.rating - sum(mates) / len(mates)) < 1e-12
            assert abs(row.chemistry - (sum(same) / len(same) if same else 0.0)) < 1e-12
        else:
            mine = [p.coef for p in pair_rows if pid in (p.player1, p.player2)]
            assert row.rating == info[pid].rating
            assert abs(row.chemistry - (sum(mine) / len(mine) if mine else 0.0)) < 1e-12


def test_age_model_closed_form_matches_mllib(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(300, 1500, 200)
    y = 1.2 - 0.001 * x + rng.normal(0, 0.05, 200)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    training = spark.createDataFrame(rows, "player_id bigint, x double, y double")
    slope, intercept = AM.fit_age_model(training)
    assert slope != 0.0
    ml_slope, ml_intercept = AM.fit_with_mllib(training)
    assert abs(slope - ml_slope) < 1e-6 * abs(slope) and abs(intercept - ml_intercept) < 1e-6
    out = AM.age_rating_model(training).collect()
    fitted = intercept + slope * x
    rmse = math.sqrt(np.mean((y - fitted) ** 2))
    r2 = 1 - np.sum((y - fitted) ** 2) / np.sum((y - y.mean()) ** 2)
    assert abs(out[0].rmse - rmse) < 1e-12 and abs(out[0].r2 - r2) < 1e-9


def test_age_model_shrinks_small_effects_to_zero(spark):
    rows = [(i, float(400 + i), 0.5 + 0.0001 * i) for i in range(50)]
    training = spark.createDataFrame(rows, "player_id bigint, x double, y double")
    slope, intercept = AM.fit_age_model(training)
    assert slope == 0.0 and abs(intercept - np.mean([r[2] for r in rows])) < 1e-12


def test_round5_helper_is_exact():
    assert _round5(Fraction(394375, 1000000)) == Fraction(39438, 100000)
    assert Decimal("0.394375").quantize(Decimal("0.00001"), rounding=ROUND_FLOOR) == Decimal("0.39437")


def test_age_model_takes_its_penalty(spark):
    rows = spark.createDataFrame([(float(x), 0.5 + 0.1 * x) for x in range(20)], "x double, y double")
    assert AM.fit_age_model(rows, 0.0) == pytest.approx((0.1, 0.5))
    assert 0 < AM.fit_age_model(rows, 0.1)[0] < 0.1 and AM.fit_age_model(rows, 100.0, 1.0)[0] == 0
