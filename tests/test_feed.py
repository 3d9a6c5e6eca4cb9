"""The live feed: classification, and the stream equal to the batch for any split and restart."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from corvid.sources import files
from corvid.sources.tables import read_table
from corvid.streaming import ingest as IN


def _split_feed(spark, sf_dir, folder, parts):
    """Write the feed table as ``parts`` files by offset range, for streaming."""
    lines = read_table(spark, sf_dir, "feed_lines")
    n = lines.count()
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = f"{folder}/part-{i:03d}"
        lines.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.parquet(path)
        paths.append(path)
    return lines, paths


def _stream(spark, source, out, per_trigger=1):
    query = IN.ingest_feed(IN.read_feed_stream(spark, source, per_trigger), out)
    query.awaitTermination()
    assert query.exception() is None


def _rows(df, keys):
    return sorted(tuple(r) for r in df.select(*keys, *[c for c in df.columns if c not in keys]).collect())


def _at(hour, minute=0):
    return dt.datetime(2018, 6, 1, hour, minute)


def test_raw_text_feeds(spark, scratch_dir):
    line = '{"wyId": 5}'
    spark.createDataFrame([(line,)], "value string").write.text(f"{scratch_dir}/text")
    for number, stream in enumerate((IN.read_text_feed(spark, f"{scratch_dir}/text"), files.read_feed(spark, "text", path=f"{scratch_dir}/text"))):
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/c{number}").trigger(availableNow=True).start(f"{scratch_dir}/o{number}")
        query.awaitTermination()
        assert [(r.offset, r.line, r.arrived_at is None) for r in spark.read.parquet(f"{scratch_dir}/o{number}").collect()] == [(None, line, False)]
