"""Pair chemistry: how well two players' rating changes agree within a match.

For every pair of players (both non-zero, ``player1 < player2``) in the
same match, with changes a and b and m = round5((|a| + |b|) / 2), the
coefficient is round5(0.5 + m) when "same team" equals "same strict sign",
else round5(0.5 - m). The self-join is an equi-join on ``match_id``; its
output is quadratic in the players of one match, which squads bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.numeric import EXACT, round5

HALF = "0.5"


def match_chemistry(ratings: DataFrame) -> DataFrame:
    """(match_id, player1, player2, coef) for every pair of rated rows in a match."""
    # One shuffle by match: both sides of the self-join reuse it, so the rating
    # rows are computed once and joined partition by partition.
    rows = (
        ratings.filter(F.col("player_id") != 0)
        .select("match_id", "player_id", "team_id", F.col("change").cast(EXACT).alias("change"))
        .repartition("match_id")
    )
    a = rows.select("match_id", F.col("player_id").alias("player1"), F.col("team_id").alias("t1"), F.col("change").alias("a"))
    b = rows.select("match_id", F.col("player_id").alias("player2"), F.col("team_id").alias("t2"), F.col("change").alias("b"))
    pairs = a.join(b, "match_id").filter(F.col("player1") < F.col("player2"))
    m = round5((F.abs("a") + F.abs("b")) / F.lit(2)).cast(EXACT)
    same_team = F.col("t1") == F.col("t2")
    same_sign = ((F.col("a") > 0) & (F.col("b") > 0)) | ((F.col("a") < 0) & (F.col("b") < 0))
    half = F.lit(HALF).cast("decimal(2,1)")
    coef = F.when(same_team == same_sign, round5(half + m)).otherwise(round5(half - m))
    return pairs.select("match_id", "player1", "player2", coef.alias("coef"))


def pair_chemistry(chemistry: DataFrame) -> DataFrame:
    """(player1, player2, coef, matches): mean coefficient per pair over shared matches."""
    return chemistry.groupBy("player1", "player2").agg(F.avg("coef").alias("coef"), F.count("*").alias("matches"))


def pair_ends(pairs: DataFrame) -> DataFrame:
    """Each pair once per member: (player_id, partner, coef)."""
    return pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("player1").alias("player_id"), F.col("player2").alias("partner"), "coef"),
                F.struct(F.col("player2").alias("player_id"), F.col("player1").alias("partner"), "coef"),
            )
        )
    )


def player_chemistry(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """(player_id, chemistry, partners) for every player of ``players``; 0 without pairs."""
    per_player = pair_ends(pairs).groupBy("player_id").agg(F.avg("coef").alias("_c"), F.count("*").alias("_n"))
    return players.select("player_id").join(per_player, "player_id", "left").select(
        "player_id",
        F.coalesce(F.col("_c"), F.lit(0.0)).alias("chemistry"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("partners"),
    )
