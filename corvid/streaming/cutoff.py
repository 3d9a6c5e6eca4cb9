"""Close each feed match a set time after its first line, and keep what comes later apart.

Totals of a closed match never change, and no state grows with the events:
the query remembers one opening time per match. Lines must be read in offset
order, as the first line of a match decides when it closes. Each micro-batch
writes ``batch_id=<n>`` partitions, which a replay overwrites:

* ``openings``: the arrival of the first line of each new match;
* ``in_time``: the lines that count, with the counters of events;
* ``late``: lines that arrived after their match had closed, unchanged;
* ``rejects``: lines of neither kind or without their ids, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.operators import events as E
from corvid.sources import fs
from corvid.streaming import feed as FD

IN_TIME = "offset bigint, kind string, id bigint, match_id bigint, player_id bigint, team_id bigint, " + ", ".join(f"{c} int" for c in E.COUNTERS)
SCHEMAS = {
    "openings": "match_id bigint, opened_at timestamp",
    "in_time": IN_TIME,
    "late": "offset bigint, arrived_at timestamp, kind string, match_id bigint, event_id bigint, seconds_late double, line string",
    "rejects": "offset bigint, arrived_at timestamp, line string, reason string",
}


def read_written(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame:
    """What all micro-batches wrote to a table, or only those before batch ``before``."""
    batches = [d for d in fs.list_dirs(spark, f"{out}/{name}") if before is None or int(d.split("=")[1]) < before]
    return spark.read.schema(SCHEMAS[name]).parquet(*[f"{out}/{name}/{d}" for d in batches]) if batches else spark.createDataFrame([], SCHEMAS[name])


def process_batch(lines: DataFrame, batch_id: int, out: str, horizon: str) -> None:
    """Split one micro-batch of classified lines into those in time, late ones and rejects."""
    spark = lines.sparkSession

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

    lines = lines.persist()
    known = lines.filter(F.col("kind") != FD.REJECT)
    first = known.groupBy("match_id").agg(F.min_by("arrived_at", "offset").alias("opened_at"))
    earlier = read_written(spark, out, "openings", batch_id)
    write(first.join(earlier, "match_id", "left_anti"), "openings")
    openings = read_written(spark, out, "openings", batch_id + 1).join(first.select("match_id"), "match_id", "left_semi")
    closes = F.col("opened_at") + F.expr(f"INTERVAL {horizon}")
    dated = known.join(openings, "match_id").withColumn("closed_at", closes).persist()
    is_late = F.coalesce(F.col("arrived_at") > F.col("closed_at"), F.lit(False))
    seconds = (F.unix_micros("arrived_at") - F.unix_micros("closed_at")) / 1_000_000
    write(dated.filter(is_late).select("offset", "arrived_at", "kind", "match_id", "event_id", seconds.alias("seconds_late"), "line"), "late")
    events = FD.typed_events(dated.filter(~is_late))
    counted = events.select(
        "offset", F.lit(FD.EVENT).alias("kind"), "id", *E.KEYS, *E.counter_columns(F.col("event_code"), F.col("sub_event_code"), F.col("tags.id"))
    )
    records = dated.filter(~is_late & (F.col("kind") == FD.MATCH)).select("offset", "kind", "match_id")
    write(counted.unionByName(records, allowMissingColumns=True), "in_time")
    write(FD.feed_rejects(lines), "rejects")
    dated.unpersist()
    lines.unpersist()


def cut_off_feed(lines: DataFrame, out: str, horizon: str = "6 hours") -> StreamingQuery:
    """Start the query over the streaming feed ``lines``, as far as they are there; tables go below ``out``."""
    return (
        FD.classify(lines, whole_ids=True)
        .writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, out, horizon))
        .trigger(availableNow=True)
        .start()
    )


def closed_totals(spark: SparkSession, out: str) -> DataFrame:
    """Counter totals per match, player and team over the lines in time; resent events count once."""
    events = read_written(spark, out, "in_time").filter(F.col("kind") == FD.EVENT)
    return E.player_match_totals(events.dropDuplicates(["match_id", "id"]))
