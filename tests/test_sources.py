"""Round trips of the file readers and writers through fresh temporary folders."""

from __future__ import annotations

import json
import os

from corvid.operators import sketches as K
from corvid.sources import files
from corvid.sources.sinks import write_csv


def test_sketch_and_edge_files(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "s.ndjson"), "w") as fh:
        fh.write(json.dumps({"word": "cat", "countrycode": "US", "recognized": True, "key_id": "1" * 16,
                             "timestamp": "2017-03-04 10:00:00.1 UTC", "drawing": [[[1], [2]]]}) + "\n")
        fh.write("not json\n")
    lines = files.read_sketches(spark, os.path.join(scratch_dir, "s.ndjson"))
    assert sorted(r.reason or "" for r in K.validate_sketches(lines).collect()) == ["", "not_json"]
    with open(os.path.join(scratch_dir, "e.txt"), "w") as fh:
        fh.write("# header\n1\t2\n2 3\nbad\n")
    assert sorted((r.src, r.dst) for r in files.read_edges(spark, os.path.join(scratch_dir, "e.txt")).collect()) == [("1", "2"), ("2", "3")]


def test_csv_round_trip_by_header(spark, scratch_dir):
    stats = spark.createDataFrame([("k1", "cat", "t", "True", "4")], files.SHAPE_STATS_SCHEMA)
    write_csv(stats.select("total_strokes", "word", "key_id", "recognized", "timestamp"), f"{scratch_dir}/csv", single_file=True)
    back = files.read_shape_stats(spark, f"{scratch_dir}/csv").collect()
    assert [tuple(r) for r in back] == [("k1", "cat", "t", "True", "4")]
    inferred = files.read_csv_table(spark, f"{scratch_dir}/csv").collect()[0]
    assert inferred.total_strokes == 4


def test_request_documents_and_responses(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/req")
    # Request bodies made up for the test.
    for i, body in enumerate(['{"req_type": 2,\n "name": "A. B",\n}', '{"date": "2018-01-01"}']):
        with open(f"{scratch_dir}/req/{i}.json", "w") as fh:
            fh.write(body)
    docs = files.read_requests(spark, f"{scratch_dir}/req")
    assert docs.count() == 2 and docs.select("request_id").distinct().count() == 2
    answers = spark.createDataFrame([(1, "player", '{"status":"ok"}'), (2, "match", '{"status":"no_match"}')], "request_id bigint, route string, answer string")
    files.write_responses(answers, f"{scratch_dir}/out")
    assert sorted(n for n in os.listdir(f"{scratch_dir}/out") if not n.startswith(".")) == ["_SUCCESS", "route=match", "route=player"]
    assert spark.read.json(f"{scratch_dir}/out/route=player").first().status == "ok"


def test_append_batch_is_idempotent(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    files.append_batch(df, f"{scratch_dir}/t", 0)
    files.append_batch(df, f"{scratch_dir}/t", 0)  # a replay of the same batch
    files.append_batch(df.limit(1), f"{scratch_dir}/t", 1)
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 3
