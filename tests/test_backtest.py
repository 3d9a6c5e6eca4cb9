"""Win chances before each match against a plain loop over all earlier matches."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corvid.operators import backtest
from corvid.operators import chemistry as CH
from corvid.operators import ratings as R
from corvid.plans import football_jobs


@pytest.fixture(scope="module")
def parts(spark, sf001):
    metrics = football_jobs.metrics_frame(spark, sf001).persist()
    running, chemistry = R.running_ratings(metrics).persist(), CH.match_chemistry(R.match_ratings(metrics)).persist()
    return football_jobs._matches(spark, sf001), running, chemistry


def plain_chances(matches, running, chemistry) -> dict[int, tuple]:
    """For each match, everything known of earlier ones is gathered anew."""
    ratings, pairs = defaultdict(list), defaultdict(list)
    for r in running.collect():
        ratings[r["player_id"]].append((r["match_id"], r["team_id"], r["rating"]))
    for r in chemistry.collect():
        pairs[r["player1"]].append((r["match_id"], r["player2"], r["coef"]))
        pairs[r["player2"]].append((r["match_id"], r["player1"], r["coef"]))
    found = {}
    for m in matches.filter("status = 'Played'").collect():
        sides = {}
        for key, team in m["teams_data"].items():
            total = 0.0
            for player in {p["player_id"] for p in team["formation"]["lineup"]}:
                earlier = [r for r in ratings[player] if r[0] < m["wy_id"]]
                partners = defaultdict(list)
                for match_id, partner, coef in pairs[player]:
                    if match_id < m["wy_id"]:
                        partners[partner].append(coef)
                means = [sum(c) / len(c) for c in partners.values()]
                total += (max(earlier)[2] if earlier else 0.5) * (sum(means) / len(means) if means else 0)
            sides[team["side"]] = int(key), total / 11
        (home, hs), (away, as_) = sides["home"], sides["away"]
        outcome = {0: "draw", home: "home", away: "away"}.get(m["winner"])
        found[m["wy_id"]] = home, away, hs, as_, 100 * (0.5 + hs - (hs + as_) / 2), outcome
    return found


def test_chances_equal_a_plain_loop(parts):
    found = {r[0]: tuple(r)[1:] for r in backtest.win_chance_backtest(*parts).collect()}
    expected = plain_chances(*parts)
    assert found.keys() == expected.keys() and len({f[4] for f in found.values()}) > 5
    for match_id, row in found.items():
        assert row == pytest.approx(expected[match_id], abs=1e-9)


def test_later_matches_change_no_chance(parts):
    matches, running, chemistry = parts
    middle = matches.agg(F.percentile_approx("wy_id", 0.5)).first()[0]
    earlier = [df.filter(F.col(key) < middle) for df, key in zip(parts, ("wy_id", "match_id", "match_id"))]
    known = backtest.win_chance_backtest(matches.filter(F.col("wy_id") <= middle), *earlier[1:])
    full = backtest.win_chance_backtest(*parts).filter(F.col("match_id") <= middle)
    assert {r[0]: pytest.approx(r[5], abs=1e-9) for r in full.collect()} == {r[0]: r[5] for r in known.collect()}


def test_blocks_do_not_matter(spark):
    # Made-up careers over many blocks of two match ids.
    facts = spark.createDataFrame([(1, m, m / 100, 0.5, 1) for m in range(0, 40, 3)], "player_id long, match_id long, rating double, chemistry double, partners long")
    lookups = spark.createDataFrame([(p, m, "x") for p in (1, 2) for m in range(42)], "player_id long, match_id long, side string")
    found = {(r["player_id"], r["match_id"]): (r["rating"], r["chemistry"]) for r in backtest.as_of(lookups, facts, block_bits=1).collect()}
    for (player, match), row in found.items():
        last = (match - 1) // 3 * 3
        assert row == ((last / 100, 0.5) if player == 1 and match else (0.5, 0))


def test_summary_counts_favourites(spark):
    rows = [(60.0, "home"), (40.0, "home"), (30.0, "away"), (50.0, "home"), (70.0, "draw"), (70.0, None)]
    table = spark.createDataFrame(rows, "home_chance double, outcome string")
    assert tuple(backtest.favourite_summary(table).first()) == (3, 2, pytest.approx(2 / 3))
