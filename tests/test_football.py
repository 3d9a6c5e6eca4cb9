"""Football operators on hand-built totals, records and ratings with worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corvid.operators import chemistry as CH
from corvid.operators import events as E
from corvid.operators import matches as M
from corvid.operators import metrics as MT
from corvid.operators import ratings as R
from corvid.sources.tables import SCHEMAS

TOTALS_SCHEMA = "match_id bigint, player_id bigint, team_id bigint, minutes int, " + ", ".join(f"{c} bigint" for c in E.COUNTERS)


def _totals_row(**over):
    base = dict(
        accurate_normal_pass=8, normal_pass=10, key_pass=1, accurate_key_pass=0, duels_won=2, neutral_duels=2,
        total_duels=4, effective_free_kicks=1, penalties_scored=0, total_free_kicks=2, on_target_goal=1,
        on_target_no_goal=1, total_shots=4, fouls=2, own_goals=0, goals=1,
    )
    base.update(over)
    minutes = base.pop("minutes", 90)
    return (1, 7, 100, minutes, *[base[c] for c in E.COUNTERS])


def _metrics(spark, variant, **over):
    df = spark.createDataFrame([_totals_row(**over)], TOTALS_SCHEMA)
    return MT.player_match_metrics(df, variant).collect()[0]


def test_metrics_as_written(spark):
    m = _metrics(spark, "as_written")
    got = [round(m[c], 5) for c in MT.METRIC_COLUMNS]
    assert got == [0.83333, 0.75, 0.5, 0.75, 0.74375, 0.64375]


def test_metrics_corrected(spark):
    m = _metrics(spark, "corrected")
    got = [round(m[c], 5) for c in MT.METRIC_COLUMNS]
    assert got == [0.72727, 0.75, 0.5, 0.375, 0.61747, 0.51747]


def test_no_free_kicks_zeroes_performance_as_written(spark):
    m = _metrics(spark, "as_written", effective_free_kicks=0, total_free_kicks=0)
    assert m.free_kick_effectiveness == 0.0 and m.contribution == 0.0 and m.performance == 0.0
    c = _metrics(spark, "corrected", effective_free_kicks=0, total_free_kicks=0)
    assert c.performance != 0.0


def test_minutes_scale_contribution(spark):
    m = _metrics(spark, "as_written", minutes=45)
    assert abs(m.contribution - 0.70833333333 * 0.5) < 1e-9


def _perf_rows(spark, perfs, player=7):
    rows = [(i + 1, player, 100, p) for i, p in enumerate(perfs)]
    return spark.createDataFrame(rows, "match_id bigint, player_id bigint, team_id bigint, performance double")


def test_match_and_running_ratings(spark):
    metrics = _perf_rows(spark, [0.8, 0.2, 0.6])
    w1 = [r.rating for r in R.match_ratings(metrics).orderBy("match_id").collect()]
    w2 = [(r.rating, r.change) for r in R.running_ratings(metrics).orderBy("match_id").collect()]
    assert w1 == [0.65, 0.35, 0.55]
    assert [r for r, _ in w2] == [0.65, 0.425, 0.5125]
    assert [c for _, c in w2] == [0.15, -0.225, 0.0875]
    final = R.final_ratings(R.running_ratings(metrics)).collect()[0]
    assert (final.rating, final.matches) == (0.5125, 3)


def test_rating_tie_rounds_half_up(spark):
    # (0.5 + 0.64375) / 2 = 0.571875 exactly: a tie in the sixth decimal.
    got = R.match_ratings(_perf_rows(spark, [0.64375])).collect()[0]
    assert got.rating == 0.57188 and got.change == 0.07188


def test_chemistry_example(spark):
    rows = [(1, 1, 10, 0.6, 0.1), (1, 2, 10, 0.7, 0.2), (1, 3, 20, 0.4, -0.1), (1, 4, 20, 0.5, 0.0), (1, 0, 20, 0.25, -0.25)]
    ratings = spark.createDataFrame(rows, "match_id bigint, player_id bigint, team_id bigint, rating double, change double")
    got = {(r.player1, r.player2): r.coef for r in CH.match_chemistry(ratings).collect()}
    assert got == {(1, 2): 0.65, (1, 3): 0.6, (1, 4): 0.55, (2, 3): 0.65, (2, 4): 0.6, (3, 4): 0.45}
    pairs = CH.pair_chemistry(CH.match_chemistry(ratings))
    players = spark.createDataFrame([(0,), (1,), (9,)], "player_id bigint")
    chem = {r.player_id: (round(r.chemistry, 9), r.partners) for r in CH.player_chemistry(pairs, players).collect()}
    assert chem == {0: (0.0, 0), 1: (0.6, 3), 9: (0.0, 0)}


def _member(pid, goals="0", own="0", yellow="0", red="0"):
    return {"player_id": pid, "own_goals": own, "red_cards": red, "goals": goals, "yellow_cards": yellow}


def _match(spark, wy_id=5, duration="Regular", substitutions=None, copies=1):
    lineup = [_member(i) for i in range(1, 12)]
    lineup[2] = _member(3, goals="2", yellow="34")
    bench = [_member(12), _member(13, goals="null"), _member(14)]
    subs = substitutions if substitutions is not None else [
        {"player_in": 12, "player_out": 10, "minute": 60},
        {"player_in": 13, "player_out": 12, "minute": 85},
        {"player_in": 15, "player_out": 11, "minute": 93},
    ]
    team = {"team_id": 100, "side": "home", "score": 2, "score_ht": 1, "score_et": 0, "score_p": 0, "coach_id": 1,
            "has_formation": 1, "formation": {"bench": bench, "lineup": lineup, "substitutions": subs}}
    away = {**team, "team_id": 200, "formation": {"bench": [], "lineup": [_member(21, own="1", red="80")], "substitutions": None}}
    row = (wy_id, "A - B, 2 - 0", "x", "2018-01-02 19:45:00", "Played", duration, 100, "Stadium", 3, {"100": team, "200": away})
    return spark.createDataFrame([row] * copies, SCHEMAS["matches"])


def test_minutes_as_written_and_corrected(spark):
    matches = _match(spark, copies=2)
    got = {r.player_id: r.minutes for r in M.minutes_played(matches).collect()}
    assert got == {10: 60, 12: 25, 13: 5, 14: 0, 15: -3, 11: 93}
    fixed = {(r.team_id, r.player_id): r.minutes for r in M.minutes_played_corrected(matches).collect()}
    assert fixed[(100, 1)] == 90 and fixed[(100, 15)] == 0 and fixed[(100, 11)] == 90 and fixed[(200, 21)] == 90
    assert all(0 <= v <= 90 for v in fixed.values())


def test_extra_time_full_time(spark):
    matches = _match(spark, duration="ExtraTime", substitutions=[{"player_in": 12, "player_out": 10, "minute": 100}])
    got = {r.player_id: r.minutes for r in M.minutes_played(matches).collect()}
    assert got == {10: 100, 12: 20, 13: 0, 14: 0}
    assert M.match_headers(matches).collect()[0].full_time == 120


def test_profiles_and_squads(spark):
    matches = _match(spark, copies=3)
    p = M.match_profiles(matches).collect()
    assert len(p) == 1
    prof = p[0]
    assert prof.yellow_cards == [3] and prof.red_cards == [21]
    assert [tuple(g) for g in prof.goals] == [(3, 100, 2)]
    assert [tuple(g) for g in prof.own_goals] == [(21, 200, 1)]
    assert prof.kickoff.isoformat().startswith("2018-01-02T19:45")
    squads = M.match_squads(matches).collect()
    assert len(squads) == 15
    assert {r.player_id: r.goals for r in squads}[13] == 0  # 'null' goals count 0


def test_event_counters_rules(spark):
    rows = [
        (1, 9, 100, 7, 8, 0, [1801, 302]),
        (1, 9, 100, 7, 8, 0, [1801, 302]),  # exact resend
        (2, 9, 100, 7, 1, 0, [701, 703]),
        (3, 9, 100, 7, 3, 35, [1801, 101]),
        (4, 9, 100, 7, 10, 0, [1801, 101]),
        (5, 9, 100, 7, 10, 0, [1802]),
        (6, 9, 100, 0, 2, 0, [102]),
    ]
    df = spark.createDataFrame(
        [(i, m, t, p, code, sub, [{"id": x} for x in tags]) for i, m, t, p, code, sub, tags in rows],
        "id bigint, match_id bigint, team_id bigint, player_id bigint, event_code int, sub_event_code int, tags array<struct<id:int>>",
    )
    c = {r.id: r for r in E.event_counters(df).collect()}
    assert len(c) == 6
    assert (c[1].accurate_normal_pass, c[1].normal_pass, c[1].key_pass, c[1].accurate_key_pass) == (1, 1, 1, 1)
    assert (c[2].duels_won, c[2].total_duels) == (1, 2)
    assert (c[3].effective_free_kicks, c[3].total_free_kicks, c[3].penalties_scored, c[3].goals) == (1, 1, 1, 1)
    assert (c[4].on_target_goal, c[4].on_target_no_goal, c[4].total_shots) == (1, 0, 1)
    assert (c[5].on_target_goal, c[5].total_shots) == (0, 1)
    assert (c[6].fouls, c[6].own_goals) == (1, 1)
    totals = {(r.player_id): r for r in E.player_match_totals(E.event_counters(df)).collect()}
    assert totals[7].n_events == 5 and totals[0].n_events == 1 and totals[7].goals == 2


@pytest.mark.parametrize("parts", [1, 3])
def test_totals_do_not_depend_on_partitioning(spark, sf0001, parts):
    events = spark.read.parquet(f"{sf0001}/match_events.parquet").repartition(parts)
    a = E.player_match_totals(E.event_counters(events)).orderBy(*E.KEYS).collect()
    b = E.player_match_totals(E.event_counters(events.orderBy(F.rand(3)))).orderBy(*E.KEYS).collect()
    assert a == b


def test_more_events_mean_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(E, "EVENTS_PER_TASK", 50, raising=False)
    one = F.lit(1).cast("int")
    events = spark.range(4000).select(
        "id", (F.col("id") % 800).alias("match_id"), F.lit(1).alias("team_id"), F.lit(1).alias("player_id"),
        one.alias("event_code"), one.alias("sub_event_code"), F.array(F.struct(one.alias("id"))).alias("tags"),
    )
    held = E.event_counters(events).groupBy(F.spark_partition_id()).count()
    assert held.agg(F.sum("count"), F.max("count") < 150).first() == (4000, True)
