"""Connected components against a plain search, and JSON values with something behind them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corvid.functions import json as J
from corvid.operators.components import connected_components


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(100 + i, 101 + i) for i in range(12)] + [(200, 200)]
    lowest = {n: n for e in edges for n in e}
    for _ in lowest:
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    rows = connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long"), "a", "b").collect()
    assert len(rows) == len(lowest)
    assert {r["node"]: r["component"] for r in rows} == lowest


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_text_behind_an_object_is_no_json(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] x', "", None, "[1]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.is_object(F.col("t"), J.parse(F.col("t"))).alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True, True, *[False] * 7]
