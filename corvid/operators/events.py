"""Match events → the sixteen per-event counters and their per-player totals.

Events are de-duplicated by id first (exact resends share an id), then each
event becomes one row of 0/1 counters from its event code and tag set. The
totals are a plain grouped sum, so resends, row order and batch splits
cannot change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event codes.
DUEL, FOUL, FREE_KICK, PASS, SHOT = 1, 2, 3, 8, 10
PENALTY = 35  # sub-event code of a penalty kick
# Tag ids.
GOAL, OWN_GOAL, KEY_PASS = 101, 102, 302
DUEL_LOST, DUEL_NEUTRAL, DUEL_WON = 701, 702, 703
ACCURATE, INACCURATE = 1801, 1802

COUNTERS = (
    "accurate_normal_pass",
    "normal_pass",
    "key_pass",
    "accurate_key_pass",
    "duels_won",
    "neutral_duels",
    "total_duels",
    "effective_free_kicks",
    "penalties_scored",
    "total_free_kicks",
    "on_target_goal",
    "on_target_no_goal",
    "total_shots",
    "fouls",
    "own_goals",
    "goals",
)
KEYS = ("match_id", "player_id", "team_id")
EVENTS_PER_TASK = 250_000  # a task holds its distinct events in memory, about 200 MB of them


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("int")


def counter_columns(event_code: Column, sub_event_code: Column, tag_ids: Column) -> list[Column]:
    """The sixteen counters of one event, as int columns named after :data:`COUNTERS`."""
    tags = F.coalesce(tag_ids, F.array().cast("array<int>"))

    def has(tag: int) -> Column:
        return F.array_contains(tags, tag)

    is_pass, is_duel = event_code == PASS, event_code == DUEL
    is_fk, is_shot = event_code == FREE_KICK, event_code == SHOT
    on_target_goal = is_shot & has(ACCURATE) & has(GOAL)
    on_target_no_goal = is_shot & has(ACCURATE) & ~has(GOAL)
    values = {
        "accurate_normal_pass": _flag(is_pass & has(ACCURATE)),
        "normal_pass": _flag(is_pass & has(ACCURATE)) + _flag(is_pass & has(INACCURATE)),
        "key_pass": _flag(is_pass & has(KEY_PASS)),
        "accurate_key_pass": _flag(is_pass & has(KEY_PASS) & has(ACCURATE)),
        "duels_won": _flag(is_duel & has(DUEL_WON)),
        "neutral_duels": _flag(is_duel & has(DUEL_NEUTRAL)),
        "total_duels": _flag(is_duel & has(DUEL_LOST)) + _flag(is_duel & has(DUEL_NEUTRAL)) + _flag(is_duel & has(DUEL_WON)),
        "effective_free_kicks": _flag(is_fk & has(ACCURATE)),
        "penalties_scored": _flag(is_fk & (sub_event_code == PENALTY) & has(GOAL)),
        "total_free_kicks": _flag(is_fk & has(ACCURATE)) + _flag(is_fk & has(INACCURATE)),
        "on_target_goal": _flag(on_target_goal),
        "on_target_no_goal": _flag(on_target_no_goal),
        "total_shots": _flag(is_shot & (has(ACCURATE) | has(INACCURATE))),
        "fouls": _flag(event_code == FOUL),
        "own_goals": _flag(has(OWN_GOAL)),
        "goals": _flag(has(GOAL)),
    }
    return [values[name].alias(name) for name in COUNTERS]


def counted_events(events: DataFrame) -> DataFrame:
    """(id, match_id, player_id, team_id, 16 counters) per row of events that hold no copies."""
    return events.select("id", *KEYS, *counter_columns(F.col("event_code"), F.col("sub_event_code"), F.col("tags.id")))


def event_counters(events: DataFrame) -> DataFrame:
    """(id, match_id, player_id, team_id, 16 counters) per distinct event id.

    Copies of an event share its match, so one shuffle by match brings them
    together, and totals per match need no other. The number of tasks grows
    with the number of events, so that the memory of one does not.
    """
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-events.count() // EVENTS_PER_TASK))
    return counted_events(events).repartition(tasks, "match_id").dropDuplicates(["match_id", "id"])


def player_match_totals(counters: DataFrame) -> DataFrame:
    """Sum of each counter per (match_id, player_id, team_id), with the event count."""
    return counters.groupBy(*KEYS).agg(
        F.count("*").alias("n_events"), *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    )


def summed_totals(partials: DataFrame) -> DataFrame:
    """Totals per (match_id, player_id, team_id) from partial ones."""
    return partials.groupBy(*KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_events", *COUNTERS)])


def team_match_totals(counters: DataFrame) -> DataFrame:
    """Per (match_id, team_id): events, passes, duels, shots, fouls and goals."""
    picked = {
        "passes": "normal_pass",
        "accurate_passes": "accurate_normal_pass",
        "total_duels": "total_duels",
        "duels_won": "duels_won",
        "total_shots": "total_shots",
        "on_target_goal": "on_target_goal",
        "fouls": "fouls",
        "goals": "goals",
        "own_goals": "own_goals",
    }
    return counters.groupBy("match_id", "team_id").agg(
        F.count("*").alias("n_events"), *[F.sum(src).cast("bigint").alias(name) for name, src in picked.items()]
    )


REPORT_TOTALS = ("n_events", "passes", "accurate_passes", "total_duels", "duels_won", "total_shots", "on_target_goal", "fouls", "goals", "own_goals")


def side_by_side(headers: DataFrame, sides: DataFrame, team_totals: DataFrame, names: DataFrame) -> DataFrame:
    """Match headers with the two teams' totals as ``a_*`` and ``b_*`` columns.

    Teams are those of the match record, ordered by team id; each match
    record has its own row even when one team has no events.
    """
    per_team = sides.join(team_totals, ["match_id", "team_id"], "left").join(names, "team_id", "left")
    packed = per_team.select(
        "match_id",
        F.struct("team_id", "team_name", "side", "score", *REPORT_TOTALS).alias("t"),
    )
    pairs = packed.groupBy("match_id").agg(F.array_sort(F.collect_list("t")).alias("teams"))
    a, b = F.get(F.col("teams"), 0), F.get(F.col("teams"), 1)
    cols = [a[f].alias(f"a_{f}") for f in ("team_id", "team_name", "side", "score", *REPORT_TOTALS)]
    cols += [b[f].alias(f"b_{f}") for f in ("team_id", "team_name", "side", "score", *REPORT_TOTALS)]
    return headers.join(pairs, "match_id", "left").select(
        "match_id", "kickoff", "duration", "venue", "gameweek", "winner", *cols
    )
