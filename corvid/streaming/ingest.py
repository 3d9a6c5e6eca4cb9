"""Structured Streaming job that keeps the football tables up to date from the live feed.

One streaming query reads feed lines, classifies them and drops repeats by
(kind, id): an event counts once per event id and a match record once per
``wyId``, however late or often it arrives. The de-duplication state lives
in the query's checkpoint, in a RocksDB state store unless the session
names another provider (``spark.sql.streaming.stateStore.providerClass``).

Each micro-batch then writes, into a ``batch_id=<n>`` partition that a
replay of the same batch overwrites:

* ``event_counters``: the sixteen counters of each new event;
* ``player_partials``: per (match, player, team) sums of those counters;
* ``match_profiles``, ``minutes``, ``squads``: tables of each new match;
* ``rejects``: lines of neither kind, with the reason.

Totals are the sum of the partials, so they do not depend on how the feed
was cut into batches, and a restart resumes from the checkpoint without
losing or double counting a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.operators import events as E
from corvid.operators import matches as M
from corvid.sources import fs
from corvid.streaming import feed as FD

TABLES = ("event_counters", "player_partials", "match_profiles", "minutes", "squads", "rejects")
MERGED = "player_sums"
MERGE_FAN_IN = 32
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed rows (offset, arrived_at, line) from Parquet files at ``path``.

    ``path`` may be a folder that new files land in, or a single file.
    """
    reader = spark.readStream.schema(FD.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs_, hpath = fs._fs_and_path(spark, path)
    if fs_.exists(hpath) and fs_.getFileStatus(hpath).isFile():
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("basePath", parent).parquet(path[:-1] + f"[{path[-1]}]")
    return reader.parquet(path)


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw JSON text lines from files at ``path`` as (offset, arrived_at, line).

    Without a provider offset, ``offset`` is left null and ``arrived_at`` is
    the processing time.
    """
    return spark.readStream.text(path).select(
        F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("arrived_at"), F.col("value").alias("line")
    )


def deduplicated_feed(lines: DataFrame, resend_horizon: str | None = None, whole_ids: bool = False) -> DataFrame:
    """Classified lines with repeats removed: events by id, matches by wyId.

    Rejects and lines without an id are keyed by their offset, so each of
    them is kept. ``whole_ids`` is that of :func:`corvid.streaming.feed.classify`.
    Without ``resend_horizon`` every id ever seen stays in the state, so a
    repeat is dropped however late it comes. With a horizon such as
    ``"6 hours"``, a repeat is dropped when it arrives within that delay of
    the first copy (by ``arrived_at``, or the batch time when it is
    missing), and Spark evicts an id once the watermark has passed it, so
    the state stays bounded on a feed that runs for months. A line
    arriving more than the horizon behind the newest arrival is then late
    and dropped, so use it only where arrival times do not run backwards.
    """
    classified = FD.classify(lines, whole_ids)
    # Lines without an id, and rejects, are told apart by their offset, if they have one, and their text.
    ident = F.coalesce(
        F.when(F.col("kind") == FD.EVENT, F.col("event_id").cast("string")).when(F.col("kind") == FD.MATCH, F.col("match_id").cast("string")),
        F.concat(F.lit("offset:"), F.coalesce(F.col("offset").cast("string"), F.lit("")), F.lit(":"), F.col("line")),
    )
    # Past this point only rejects need their text; the others go on as parsed.
    keyed = classified.withColumn("ident", ident).withColumn("line", F.when(F.col("kind") == FD.REJECT, F.col("line")))
    if resend_horizon is None:
        return keyed.dropDuplicates(["kind", "ident"])
    seen_at = F.coalesce(F.col("arrived_at"), F.current_timestamp())
    return (
        keyed.withColumn("_seen_at", seen_at)
        .withWatermark("_seen_at", resend_horizon)
        .dropDuplicatesWithinWatermark(["kind", "ident"])
        .drop("_seen_at")
    )


def _write_partition(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/{table}/batch_id={batch_id}")


def partial_paths(spark: SparkSession, out_dir: str, first: int = 0, size: int | None = None) -> list[str]:
    """Folders of partial sums that together hold each micro-batch once, merged ones where there are any.

    With ``size``, only the batches from ``first`` on, as many as that, and only smaller merges.
    """
    wanted = range(first, first + size if size else 2**63)
    batches = {int(d.split("=")[1]) for d in fs.list_dirs(spark, f"{out_dir}/player_partials")}
    merged = [tuple(map(int, d.split("-"))) for d in fs.list_dirs(spark, f"{out_dir}/{MERGED}")]
    paths: list[str] = []
    covered: set[int] = set()
    for start, n in sorted(merged, key=lambda m: -m[1]):
        folder = f"{out_dir}/{MERGED}/{start}-{n}"
        # A merge that was stopped half-way has no mark of success.
        if start in wanted and start not in covered and n != size and start + n - 1 in wanted and fs.committed(spark, folder):
            paths.append(folder)
            covered.update(range(start, start + n))
    return paths + [f"{out_dir}/player_partials/batch_id={b}" for b in sorted(batches - covered) if b in wanted]


def merge_partials(spark: SparkSession, out_dir: str, batch_id: int, fan_in: int = MERGE_FAN_IN) -> None:
    """Add up the partial sums of the last ``fan_in`` micro-batches when ``batch_id`` completes them, then of as many such sums, and so on.

    A read then opens few folders however many batches there were. The parts
    stay, so a merge that was stopped loses nothing, and a replayed batch
    merges again.
    """
    size = fan_in
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        if paths := partial_paths(spark, out_dir, first, size):
            E.summed_totals(spark.read.parquet(*paths)).write.mode("overwrite").parquet(f"{out_dir}/{MERGED}/{first}-{size}")
        size *= fan_in


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write the side tables of one micro-batch of de-duplicated, classified lines."""
    batch = batch.persist()
    kinds = {r["kind"] for r in batch.select("kind").distinct().collect()}
    if FD.EVENT in kinds:
        counters = E.counted_events(FD.typed_events(batch)).persist()
        _write_partition(counters, out_dir, "event_counters", batch_id)
        _write_partition(E.player_match_totals(counters), out_dir, "player_partials", batch_id)
        counters.unpersist()
    if FD.MATCH in kinds:
        matches = FD.typed_matches(batch).drop("offset").persist()
        _write_partition(M.match_profiles(matches), out_dir, "match_profiles", batch_id)
        _write_partition(M.minutes_played(matches), out_dir, "minutes", batch_id)
        _write_partition(M.match_squads(matches), out_dir, "squads", batch_id)
        matches.unpersist()
    if FD.REJECT in kinds:
        _write_partition(FD.feed_rejects(batch), out_dir, "rejects", batch_id)
    merge_partials(batch.sparkSession, out_dir, batch_id)
    batch.unpersist()


def use_rocksdb(spark: SparkSession) -> None:
    """Keep de-duplication state, which holds every id seen, in RocksDB (off the heap) unless the session chose a provider.

    A restarted query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def ingest_feed(
    lines: DataFrame,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = "1 second",
    resend_horizon: str | None = None,
) -> StreamingQuery:
    """Start the ingest query over the streaming DataFrame ``lines``.

    ``available_now`` processes everything present and stops (batch-style
    runs and tests); otherwise a micro-batch runs every ``processing_time``.
    ``resend_horizon`` bounds the de-duplication state (see
    :func:`deduplicated_feed`).
    """
    use_rocksdb(lines.sparkSession)
    writer = (
        deduplicated_feed(lines, resend_horizon)
        .writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_output(spark: SparkSession, out_dir: str, table: str, empty: DataFrame) -> DataFrame:
    """Union of all batch partitions of ``table``; ``empty`` gives the shape when none exist."""
    path = f"{out_dir}/{table}"
    if not fs.exists(spark, path) or not [d for d in fs.list_dirs(spark, path) if d.startswith("batch_id=")]:
        return empty
    return spark.read.parquet(path).drop("batch_id")


def merged_player_totals(spark: SparkSession, out_dir: str, empty: DataFrame) -> DataFrame:
    """Running totals per (match, player, team): the sum of every batch's partial sums."""
    paths = partial_paths(spark, out_dir)
    return E.summed_totals(spark.read.parquet(*paths) if paths else empty)
