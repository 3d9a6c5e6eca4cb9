"""Winning chances as the prediction would have given them before each match.

What is known of a player changes with their matches: the carried-forward
rating, and the mean chemistry with all partners so far. Both are kept as one
row of facts per player and match, and looked up as of an earlier point in
time. Players are cut into blocks of match ids as in
:mod:`corvid.operators.ratings`, so that no task sorts a whole career.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.matches import distinct_matches
from corvid.operators.ratings import BLOCK_BITS
from corvid.operators.requests import LINEUP_SIZE

START_RATING = 0.5


def chemistry_changes(chemistry: DataFrame) -> DataFrame:
    """(player_id, match_id, chemistry, partners): what each match adds to the player's sum of pair means, and to its pairs.

    ``chemistry`` holds (match_id, player1, player2, coef). A pair's mean moves
    with every match that both play; the first one adds a partner.
    """
    matches = chemistry.groupBy("player1", "player2", "match_id").agg(F.sum("coef").alias("coef"), F.count("*").alias("n"))
    so_far = Window.partitionBy("player1", "player2").orderBy("match_id")
    mean = F.sum("coef").over(so_far) / F.sum("n").over(so_far)
    means = matches.withColumn("mean", mean).withColumn("before", F.lag("mean").over(so_far))
    change = F.col("mean") - F.coalesce("before", F.lit(0.0))
    first = F.when(F.col("before").isNull(), 1).otherwise(0)
    both = means.select("match_id", change.alias("chemistry"), first.alias("partners"), F.explode(F.array("player1", "player2")).alias("player_id"))
    return both.groupBy("player_id", "match_id").agg(F.sum("chemistry").alias("chemistry"), F.sum("partners").alias("partners"))


def player_facts(running: DataFrame, chemistry: DataFrame) -> DataFrame:
    """(player_id, match_id, rating, chemistry, partners): the rating after each match, and the changes of chemistry."""
    ratings = running.groupBy("player_id", "match_id").agg(F.max_by("rating", "team_id").alias("rating"))
    return ratings.join(chemistry_changes(chemistry), ["player_id", "match_id"], "left")


def as_of(lookups: DataFrame, facts: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``lookups`` (player_id, match_id and more) with the player's ``rating`` and ``chemistry`` before that match.

    Players without an earlier match have the starting rating and no chemistry.
    """
    block = F.shiftright("match_id", block_bits).alias("block")
    # Blocks with a lookup take part without facts too, so that they get what the blocks before them add up to.
    wanted = lookups.select("player_id", block).distinct()
    sums = facts.groupBy("player_id", block).agg(
        F.max_by("rating", "match_id").alias("rating"), F.sum("chemistry").alias("chemistry"), F.sum("partners").alias("partners")
    )
    before = Window.partitionBy("player_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = wanted.join(sums, ["player_id", "block"], "full").select(
        "player_id",
        "block",
        F.last("rating", ignorenulls=True).over(before).alias("rating_before"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("chemistry", "partners")],
    )
    # Within a block, lookups of a match come before its facts.
    rows = lookups.withColumn("fact", F.lit(0)).unionByName(facts.withColumn("fact", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("player_id", "block").orderBy("match_id", "fact").rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.withColumn("block", block).withColumns(
        {
            "rating": F.last("rating", ignorenulls=True).over(so_far),
            **{c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("chemistry", "partners")},
        }
    )
    joined = seen.filter("fact = 0").join(carried, ["player_id", "block"])
    partners = F.col("partners") + F.col("partners_before")
    chemistry = F.when(partners > 0, (F.col("chemistry") + F.col("chemistry_before")) / partners).otherwise(0.0)
    return joined.select(
        *lookups.columns, F.coalesce("rating", "rating_before", F.lit(START_RATING)).alias("rating"), chemistry.alias("chemistry")
    )


def win_chance_backtest(matches: DataFrame, running: DataFrame, chemistry: DataFrame) -> DataFrame:
    """(match_id, home_team, away_team, home_strength, away_strength, home_chance, outcome) per played match.

    A side's strength is the sum of rating times chemistry over its line-up,
    as both stood before the match, divided by eleven; a player listed twice
    counts once. ``home_chance`` is in percent. ``outcome`` is null when the
    winner is neither side.
    """
    played = distinct_matches(matches.filter(F.col("status") == "Played"))
    entries = F.map_entries("teams_data")

    def entry(side: str):
        return F.get(F.filter(entries, lambda e: e["value"]["side"] == side), 0)

    sides = played.select(F.col("wy_id").alias("match_id"), "winner", entry("home").alias("home"), entry("away").alias("away"))
    listed = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s)["value"]["formation"]["lineup"]["player_id"].alias("players")) for s in ("home", "away")])
    lineups = sides.select("match_id", F.inline(listed)).select("match_id", "side", F.explode(F.array_distinct("players")).alias("player_id"))
    rated = as_of(lineups.filter("player_id is not null"), player_facts(running, chemistry))
    worth = F.col("rating") * F.col("chemistry")
    strengths = rated.groupBy("match_id").agg(*[F.sum(F.when(F.col("side") == s, worth)).alias(s) for s in ("home", "away")])

    home, away = (F.coalesce(F.col(f"strengths.{s}"), F.lit(0.0)) / LINEUP_SIZE for s in ("home", "away"))
    found = sides.alias("sides").join(strengths.alias("strengths"), "match_id", "left").select(
        "match_id",
        *[F.col(f"sides.{s}")["key"].try_cast("bigint").alias(f"{s}_team") for s in ("home", "away")],
        home.alias("home_strength"),
        away.alias("away_strength"),
        "winner",
    )
    chance = F.lit(100) * (F.lit(0.5) + F.col("home_strength") - (F.col("home_strength") + F.col("away_strength")) / 2)
    outcome = F.when(F.col("winner") == 0, "draw").when(F.col("winner") == F.col("home_team"), "home").when(F.col("winner") == F.col("away_team"), "away")
    return found.withColumn("home_chance", chance).withColumn("outcome", outcome).drop("winner")


def favourite_summary(backtest: DataFrame) -> DataFrame:
    """One row: matches with a winner and a favourite, how many the favourite won, and their share."""
    decided = backtest.filter("outcome in ('home', 'away') and home_chance <> 50")
    won = F.count_if(F.col("outcome") == F.when(F.col("home_chance") > 50, "home").otherwise("away"))
    return decided.agg(F.count("*").alias("matches"), won.alias("favourite_won"), F.try_divide(won, F.count("*")).alias("share"))
