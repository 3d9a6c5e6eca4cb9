"""Keep every player's carried-forward rating current while match events and records arrive.

A rating is a chain over all matches of a player, and a late event changes a
match far back in it. So the chain is stored as a tree: a leaf says what one
match does to a rating, a node what a block of ``2 ** BLOCK_BITS`` match ids
does, and a node above it what as many such blocks do. A micro-batch counts
its new events, works out anew the matches that they touch, and then only the
nodes above those matches.

Every table grows by one ``batch_id=<n>`` partition per micro-batch, which a
replay overwrites. League tables that are there from the start are batch -1.
Where a leaf or node has several versions, that of the latest batch stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.operators import events as E
from corvid.operators import matches as M
from corvid.operators import metrics as MT
from corvid.operators import ratings as R
from corvid.sources import fs
from corvid.streaming import feed as FD
from corvid.streaming import ingest as IN

LEAGUE = -1
NODE = "player_id bigint, place bigint, team_id bigint, a bigint, k int, rows bigint, feed_rows bigint, last struct<match_id: bigint, team_id: bigint>"
TOTALS = ", ".join(f"{c} bigint" for c in (*E.KEYS, "n_events", *E.COUNTERS))
SCHEMAS = {
    "partials": TOTALS,
    "minutes": "match_id bigint, team_id bigint, player_id bigint, minutes int",
    **{f"steps_{level}": NODE for level in range(R.BLOCK_LEVELS + 1)},
}


def _table(spark: SparkSession, out: str, name: str, batch_id: int) -> DataFrame:
    """All of a table that micro-batches up to ``batch_id`` wrote, with their ``batch_id``."""
    paths = [f"{out}/{name}/{d}" for d in fs.list_dirs(spark, f"{out}/{name}") if int(d.split("=")[1]) <= batch_id]
    empty = spark.createDataFrame([], f"{SCHEMAS[name]}, batch_id int")
    return spark.read.option("basePath", f"{out}/{name}").schema(empty.schema).parquet(*paths) if paths else empty


def _write(df: DataFrame, out: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")


def _latest(steps: DataFrame) -> DataFrame:
    """The latest version of each leaf or node."""
    columns = [c for c in steps.columns if c != "batch_id"]
    newest = steps.groupBy("player_id", "place", "team_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("step"))
    return newest.select("step.*")


def _update(spark: SparkSession, out: str, touched: DataFrame | None, batch_id: int) -> None:
    """Write anew the leaves of the matches ``touched`` (of all, if None) and the nodes above them."""
    partials, minutes = _table(spark, out, "partials", batch_id), _table(spark, out, "minutes", batch_id)
    if touched is not None:
        partials, minutes = (t.join(touched, "match_id", "left_semi") for t in (partials, minutes))
    league = partials.filter(F.col("batch_id") == LEAGUE).select("match_id").distinct().withColumn("league", F.lit(1))
    metrics = MT.player_match_metrics(MT.with_minutes(E.summed_totals(partials), minutes))
    leaves = R.rating_steps(metrics).withColumn("match_id", F.col("place")).join(league, "match_id", "left")
    leaves = leaves.select(
        "player_id",
        "place",
        "team_id",
        "a",
        "k",
        F.lit(1).cast("bigint").alias("rows"),
        F.when(F.col("league").isNull(), 1).otherwise(0).cast("bigint").alias("feed_rows"),
        F.struct("match_id", "team_id").alias("last"),
    )
    _write(leaves, out, "steps_0", batch_id)
    for level in range(1, R.BLOCK_LEVELS + 1):
        block = F.shiftright("place", R.BLOCK_BITS).alias("block")
        below = _table(spark, out, f"steps_{level - 1}", batch_id).select("*", block)
        if touched is not None:
            changed = below.filter(F.col("batch_id") == batch_id).select("player_id", "block").distinct()
            below = below.join(changed, ["player_id", "block"], "left_semi")
        nodes = _latest(below).groupBy("player_id", F.col("block").alias("place")).agg(
            F.array_sort(F.collect_list(F.struct("place", "team_id", "a", "k"))).alias("steps"),
            *[F.sum(c).alias(c) for c in ("rows", "feed_rows")],
            F.max("last").alias("last"),
        )
        whole = R.joined_steps(F.col("steps"))
        nodes = nodes.withColumn("whole", whole).select(
            "player_id", "place", F.lit(0).cast("bigint").alias("team_id"), "whole.*", "rows", "feed_rows", "last"
        )
        _write(nodes, out, f"steps_{level}", batch_id)


def load_league(events: DataFrame, matches: DataFrame, out: str) -> None:
    """Start the tables from league events and match records, unless an earlier run did."""
    spark = events.sparkSession
    top = f"{out}/steps_{R.BLOCK_LEVELS}/batch_id={LEAGUE}"
    if not fs.committed(spark, top):
        _write(E.player_match_totals(E.event_counters(events)), out, "partials", LEAGUE)
        _write(M.minutes_played(matches), out, "minutes", LEAGUE)
        _update(spark, out, None, LEAGUE)


def _unknown(rows: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """``rows`` whose key is not in ``table``. The table's keys are read, and only those that meet a row go on."""
    keys = rows.select(key).distinct()
    known = table.select(F.col(table_key).alias(key)).join(keys, key, "left_semi").distinct()
    return rows.join(known, key, "left_anti")


def process_batch(batch: DataFrame, batch_id: int, out: str, league_events: DataFrame, league_matches: DataFrame) -> None:
    """Add one micro-batch of de-duplicated, classified lines. What the league tables hold already stands as it is there."""
    spark = batch.sparkSession
    batch = batch.persist()
    events = _unknown(E.counted_events(FD.typed_events(batch)), "id", league_events, "id")
    matches = _unknown(FD.typed_matches(batch).drop("offset"), "wy_id", league_matches, "wy_id")
    _write(E.player_match_totals(events), out, "partials", batch_id)
    _write(M.minutes_played(matches), out, "minutes", batch_id)
    _write(FD.feed_rejects(batch), out, "rejects", batch_id)
    new = [spark.read.parquet(f"{out}/{name}/batch_id={batch_id}").select("match_id") for name in ("partials", "minutes")]
    _update(spark, out, new[0].union(new[1]).distinct(), batch_id)
    batch.unpersist()


def keep_ratings(lines: DataFrame, out: str, league_events: DataFrame, league_matches: DataFrame) -> StreamingQuery:
    """Start the query that takes in the streaming feed ``lines``, as far as they are there, below ``out``."""
    load_league(league_events, league_matches, out)
    IN.use_rocksdb(lines.sparkSession)
    return (
        IN.deduplicated_feed(lines, whole_ids=True)
        .writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, out, league_events, league_matches))
        .trigger(availableNow=True)
        .start()
    )


def current_ratings(spark: SparkSession, out: str) -> DataFrame:
    """(player_id, rating, last_match_id, matches, feed_matches) from the highest nodes of the tree."""
    top = _latest(_table(spark, out, f"steps_{R.BLOCK_LEVELS}", 2**31 - 1))
    players = top.groupBy("player_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "team_id", "a", "k"))).alias("steps"),
        F.max("last")["match_id"].alias("last_match_id"),
        F.sum("rows").alias("matches"),
        F.sum("feed_rows").alias("feed_matches"),
    )
    rating = R.rating_after(R.joined_steps(F.col("steps"))).alias("rating")
    return players.select("player_id", rating, "last_match_id", "matches", "feed_matches")
