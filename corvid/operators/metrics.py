"""Per-match player metrics: pass, duel, free-kick and shot ratios, contribution, performance.

Two variants are built from the same totals:

* ``as_written`` keeps the original definitions: key passes count inside
  normal passes and are all taken as accurate, shots are divided by free
  kicks, and an undefined ratio makes contribution and performance 0.
* ``corrected`` keeps key passes apart, divides shots by shots and sets an
  undefined ratio to 0 before averaging.

All arithmetic runs on exact decimals formed from the integer counters, so
the later 5-decimal rounding of ratings sees exact values; the published
columns are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.numeric import EXACT, ratio

METRIC_COLUMNS = (
    "pass_accuracy",
    "duel_effectiveness",
    "free_kick_effectiveness",
    "shot_effectiveness",
    "contribution",
    "performance",
)
FULL_MATCH = 90
FULL_MATCH_BONUS = "1.05"


def _c(name: str) -> Column:
    return F.col(name).cast("bigint")


def with_minutes(totals: DataFrame, minutes: DataFrame) -> DataFrame:
    """Attach minutes played on (match, team, player); missing minutes are 90."""
    m = minutes.select("match_id", "team_id", "player_id", F.col("minutes").alias("_minutes"))
    joined = totals.join(m, ["match_id", "team_id", "player_id"], "left")
    return joined.withColumn("minutes", F.coalesce(F.col("_minutes"), F.lit(FULL_MATCH)).cast("int")).drop("_minutes")


def _ratios(variant: str) -> dict[str, Column]:
    if variant == "as_written":
        passes = ratio(_c("accurate_normal_pass") + 2 * _c("key_pass"), _c("normal_pass") + 2 * _c("key_pass"))
        shots_divisor = _c("total_free_kicks")
    elif variant == "corrected":
        passes = ratio(_c("accurate_normal_pass") + _c("accurate_key_pass"), _c("normal_pass") + _c("key_pass"))
        shots_divisor = _c("total_shots")
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return {
        "pass_accuracy": F.coalesce(passes, F.lit(0).cast(EXACT)),
        "duel_effectiveness": ratio(2 * _c("duels_won") + _c("neutral_duels"), 2 * _c("total_duels")),
        "free_kick_effectiveness": ratio(_c("effective_free_kicks") + _c("penalties_scored"), _c("total_free_kicks")),
        "shot_effectiveness": ratio(2 * _c("on_target_goal") + _c("on_target_no_goal"), 2 * shots_divisor),
    }


def player_match_metrics(with_mins: DataFrame, variant: str = "as_written") -> DataFrame:
    """Metrics per row of player-match totals that already carry ``minutes``.

    Keeps the key columns, ``minutes``, ``fouls`` and ``own_goals`` and adds
    the six metric columns as doubles.
    """
    ratios = _ratios(variant)
    if variant == "corrected":
        ratios = {k: F.coalesce(v, F.lit(0).cast(EXACT)) for k, v in ratios.items()}
    total = (
        ratios["pass_accuracy"] + ratios["duel_effectiveness"] + ratios["free_kick_effectiveness"] + ratios["shot_effectiveness"]
    ).cast(EXACT)
    minutes = F.col("minutes").cast("decimal(5,0)")
    # contribution = mean of the four ratios, times 1.05 for exactly 90 minutes, else minutes / 90.
    contribution = F.when(
        F.col("minutes") == FULL_MATCH, (total * F.lit(FULL_MATCH_BONUS).cast("decimal(3,2)") / F.lit(4)).cast(EXACT)
    ).otherwise((total * minutes / F.lit(4 * FULL_MATCH)).cast(EXACT))
    performance = (
        contribution
        - F.lit("0.05").cast("decimal(3,2)") * F.col("fouls").cast("decimal(10,0)")
        - F.lit("0.005").cast("decimal(4,3)") * F.col("own_goals").cast("decimal(10,0)")
    ).cast(EXACT)
    zero = F.lit(0).cast(EXACT)
    values = {**ratios, "contribution": contribution, "performance": performance}
    return with_mins.select(
        "match_id",
        "player_id",
        "team_id",
        "minutes",
        "fouls",
        "own_goals",
        *[F.coalesce(values[name], zero).cast("double").alias(name) for name in METRIC_COLUMNS],
    )


def metrics_output(metrics: DataFrame) -> DataFrame:
    """The published metrics columns, in order."""
    return metrics.select("match_id", "player_id", "team_id", "minutes", *METRIC_COLUMNS)
