"""Player ratings and form from per-match performance.

* ``match_ratings``: each match starts from 0.5; rating = round5((0.5 + p) / 2).
* ``running_ratings``: the rating is carried from match to match in match-id
  order; r_n = round5((r_(n-1) + p_n) / 2) from r_0 = 0.5.
* ``final_ratings``: the rating of the player's last (match_id, team_id).
* ``form_windows``: the mean performance over a player's last matches.

Performance doubles are read back as the decimal they print as, so a value
such as 0.64375 is rounded as exactly that.

One player (player 0 stands for "no player" in every match) can hold a large
share of all rows, so no step sorts or holds a whole career. Careers are cut
into blocks of consecutive match ids. For the running rating, a block is
summed up by one step: in units of 1e-5 a match turns rating ``r`` into
``(r + a) >> 1`` with a whole number ``a``, and several matches in a row into
``(r + a) >> k``. Blocks of blocks are summed up the same way, then starting
ratings are handed back down to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.numeric import EXACT, SCALE, TIE_SLACK, from_scaled, round5
from corvid.session import shared_dir

START = "0.5"
START_UNITS = 50_000
KEYS = ("match_id", "player_id", "team_id")
BLOCK_BITS = 9  # a block spans 2**9 match ids, a block of blocks 2**18
BLOCK_LEVELS = 2
# Ratings stay below 2**30 units (about 10,737) in size. After 31 matches at
# most two ratings are possible, so no step needs a longer shift.
LIMIT_UNITS = 1 << 30
LONGEST_SHIFT = 31
FORM_MATCHES = 5


def match_ratings(metrics: DataFrame) -> DataFrame:
    """(match_id, player_id, team_id, rating, change) with each match starting at 0.5."""
    perf = F.col("performance").cast(EXACT)
    rating = round5((F.lit(START).cast("decimal(2,1)") + perf) / F.lit(2))
    change = round5(rating.cast(EXACT) - F.lit(START).cast("decimal(2,1)"))
    return metrics.select(*KEYS, rating.alias("rating"), change.alias("change"))


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _after(step: Column, rating: Column) -> Column:
    """The rating that ``step`` makes of ``rating``."""
    return F.call_function("shiftright", rating + step["a"], step["k"])


def _joined(first: Column, second: Column) -> Column:
    """The one step that does what ``first`` and then ``second`` do.

    While the shifts add up to less than 31, the steps add up too. Beyond,
    the outcome is ``low`` or ``low + 1``, depending on whether the rating
    reaches a threshold, and the new step is built to switch exactly there.
    """
    low = _after(second, _after(first, _long(-LIMIT_UNITS)))
    between = F.least(_left(low + 1, second["k"]) - second["a"], _long(LIMIT_UNITS))
    threshold = F.least(_left(between, first["k"]) - first["a"], _long(LIMIT_UNITS))
    bits = first["k"] + second["k"]
    a = F.when(bits < LONGEST_SHIFT, first["a"] + _left(second["a"], first["k"])).otherwise(
        _left(low + 1, F.lit(LONGEST_SHIFT)) - threshold
    )
    return F.struct(a.alias("a"), F.least(bits, F.lit(LONGEST_SHIFT)).alias("k"))


def _with_previous(steps: DataFrame, levels: int, block_bits: int) -> DataFrame:
    """``steps`` (player_id, place, team_id, a, k) as (player_id, step, previous), with the rating before each."""
    block = F.shiftright("place", block_bits) if levels else _long(0)
    blocks = steps.groupBy("player_id", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "team_id", "a", "k"))).alias("steps")
    )
    if levels:
        whole = blocks.select("player_id", F.col("block").alias("place"), joined_steps(F.col("steps")).alias("whole"))
        above = whole.select("player_id", "place", _long(0).alias("team_id"), "whole.a", "whole.k")
        starts = _with_previous(above, levels - 1, block_bits)
        starts = starts.select("player_id", F.col("step.place").alias("block"), F.col("previous").alias("start"))
        blocks = blocks.join(starts, ["player_id", "block"])
    else:
        blocks = blocks.withColumn("start", _long(START_UNITS))
    ratings = F.aggregate(
        "steps", F.array("start"), lambda done, step: F.concat(done, F.array(_after(step, F.element_at(done, -1))))
    )
    previous = F.slice(ratings, 1, F.size("steps"))
    return blocks.select("player_id", F.inline(F.arrays_zip(F.col("steps").alias("step"), previous.alias("previous"))))


def rating_steps(metrics: DataFrame) -> DataFrame:
    """(player_id, place, team_id, a, k): what each metrics row does to a rating; ``place`` is the match id."""
    perf = (F.col("performance").cast(EXACT) * F.lit(SCALE)).cast("decimal(30,12)")
    # floor((r + p) / 2 + 0.5) equals (r + floor(p + 1)) >> 1 for whole r; a hair below a tie counts as the tie.
    a = F.floor(perf + F.lit("1").cast("decimal(1,0)") + F.lit(TIE_SLACK).cast("decimal(13,12)") * F.lit(2)).cast("bigint")
    return metrics.select("player_id", F.col("match_id").alias("place"), "team_id", a.alias("a"), F.lit(1).alias("k"))


def joined_steps(steps: Column) -> Column:
    """The one step (a, k) that does what an array of steps does in order."""
    return F.aggregate(steps, F.struct(_long(0).alias("a"), F.lit(0).alias("k")), _joined)


def rating_after(step: Column) -> Column:
    """The rating that ``step`` makes of the starting one."""
    return from_scaled(_after(step, _long(START_UNITS)))


def running_ratings(metrics: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """(match_id, player_id, team_id, rating, change), carried forward per player."""
    shared_dir(metrics.sparkSession)
    steps = rating_steps(metrics).checkpoint()
    rated = _with_previous(steps, BLOCK_LEVELS, block_bits).withColumn("units", _after(F.col("step"), F.col("previous")))
    return rated.select(
        F.col("step.place").alias("match_id"),
        "player_id",
        F.col("step.team_id").alias("team_id"),
        from_scaled(F.col("units")).alias("rating"),
        from_scaled(F.col("units") - F.col("previous")).alias("change"),
    )


def final_ratings(ratings: DataFrame) -> DataFrame:
    """(player_id, rating, matches): the rating after the greatest (match_id, team_id)."""
    return ratings.groupBy("player_id").agg(
        F.max_by("rating", F.struct("match_id", "team_id")).alias("rating"),
        F.count("*").alias("matches"),
    )


def form_windows(metrics: DataFrame, matches: int = FORM_MATCHES, block_bits: int = BLOCK_BITS) -> DataFrame:
    """(match_id, player_id, team_id, performance, window_matches, form) per metrics row.

    ``form`` is the mean performance over the row and the player's
    ``matches - 1`` rows before it, fewer at the start of a career. Rows are
    numbered per player from the row counts of the blocks before; each run of
    2**block_bits rows is then averaged on its own, with the few rows before
    it copied in.
    """
    block = F.shiftright("match_id", block_bits)
    rows = metrics.select(*KEYS, "performance", block.alias("block"))
    counts = rows.groupBy("player_id", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("player_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("player_id", "block", F.coalesce(F.sum("rows").over(before), _long(0)).alias("start"))
    in_block = F.row_number().over(Window.partitionBy("player_id", "block").orderBy("match_id", "team_id"))
    numbered = rows.withColumn("number", in_block).join(starts, ["player_id", "block"])
    numbered = numbered.withColumn("number", F.col("start") + F.col("number") - 1)
    own, reached = F.shiftright("number", block_bits), F.shiftright(F.col("number") + (matches - 1), block_bits)
    runs = numbered.select(*KEYS, "performance", "number", own.alias("own"), F.explode(F.sequence(own, reached)).alias("run"))
    window = Window.partitionBy("player_id", "run").orderBy("number").rowsBetween(1 - matches, 0)
    formed = runs.withColumns(
        {"window_matches": F.count("*").over(window).cast("int"), "form": F.avg("performance").over(window)}
    )
    return formed.filter("own = run").select(*KEYS, "performance", "window_matches", "form")
