"""Sketch validation and counts on small hand-built lines, plus a check on real tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from corvid.operators import shapes as S
from corvid.operators import sketches as K
from corvid.plans import sketch_jobs


def _sketch(word="cat", cc="US", ts="2017-03-04 10:00:00.12345 UTC", rec=True, key="5000000000000001", drawing=None):
    return {"word": word, "countrycode": cc, "timestamp": ts, "recognized": rec, "key_id": key,
            "drawing": drawing if drawing is not None else [[[3, 10], [4, 10]]]}


BASE_ROWS = [
    _sketch(cc="US", rec=True, drawing=[[[3, 9], [4, 9]]]),
    _sketch(cc="GB", rec=False, drawing=[[[30, 1], [40, 1]]]),
    _sketch(cc="US", rec=False, ts="2017-03-06 10:00:00.12345 UTC", drawing=[[[6, 1], [8, 1]]]),
    _sketch(cc="US", rec=False, ts="2017-03-05 10:00:00 UTC", drawing=[[[60, 1], [80, 1]]]),
]
# Copies of row 2 broken on purpose; each must be rejected for its stated rule.
BROKEN = [
    (_sketch(cc="gb", rec=False, drawing=[[[30], [40]]]), "countrycode"),
    (_sketch(cc="GB", rec=False, key="500000000000001", drawing=[[[30], [40]]]), "key_id"),
    (_sketch(cc="GB", rec=False, key=5000000000000001, drawing=[[[30], [40]]]), "key_id"),
    (_sketch(cc="GB", rec=False, drawing=[]), "drawing"),
    (_sketch(cc="GB", rec=False, drawing=[[[30], [40], [50]]]), "drawing"),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, json.dumps(r)) for i, r in enumerate(BASE_ROWS)]
    rows += [(10 + i, json.dumps(r)) for i, (r, _) in enumerate(BROKEN)]
    rows += [(20, '{"word": "cat", "countrycode": "GB"'), (21, "null"), (22, "   "), (23, "[1, 2]")]
    rows += [(24, json.dumps({k: v for k, v in _sketch().items() if k != "key_id"}))]
    rows += [(25, json.dumps(_sketch(word="t-shirt"))), (26, json.dumps(_sketch(rec=1))), (27, json.dumps(_sketch(rec="true")))]
    rows += [(28, json.dumps(_sketch(cc="X9"))), (29, json.dumps(_sketch(word="")))]
    return spark.createDataFrame(rows, "line_no bigint, line string")


def test_validation_reasons(lines):
    got = {r.line_no: r.reason for r in K.validate_sketches(lines).collect()}
    for i in range(len(BASE_ROWS)):
        assert got[i] is None
    for i, (_, reason) in enumerate(BROKEN):
        assert got[10 + i] == reason
    assert got[20] == got[21] == got[22] == got[23] == "not_json"
    assert got[24] == "missing_field"
    assert got[25] == "word"
    assert got[26] is None  # 1 counts as a boolean
    assert got[27] == "recognized"
    assert got[28] is None and got[29] is None


def test_recognition_counts(lines):
    valid = K.valid_sketches(lines)
    row = K.recognition_counts(valid, "cat").collect()
    # Rows 0, 26 and 28 are recognized cats (29 has the empty word); row 1 is the
    # only unrecognized one drawn on a weekend with a fractional timestamp.
    assert [(r.word, r.recognized_count, r.weekend_unrecognized_count) for r in row] == [("cat", 3, 1)]
    assert K.recognition_counts(valid, "dog").collect()[0][1:] == (0, 0)


def test_distant_counts(lines):
    base = lines.filter(F.col("line_no") < 4)
    got = {r.countrycode: r["count"] for r in K.distant_counts_by_country(K.valid_sketches(base), "cat", 5.0).collect()}
    assert got == {"GB": 1, "US": 2}


def test_records_keep_wrong_types_as_null(lines):
    rec = {r.line_no: r for r in K.sketch_records(lines).collect()}
    assert 21 not in rec and 20 not in rec
    assert rec[12].key_id is None and rec[26].recognized is None
    assert rec[13].drawing == [] and rec[13].n_strokes == 0
    assert rec[0].n_strokes == 1


def test_by_word_matches_single_word(spark, sf001):
    by_word = {r.word: r for r in sketch_jobs.sketch_recognition_by_word(spark, sf001).collect()}
    single = sketch_jobs.sketch_recognition_job(spark, sf001, "cat").collect()[0]
    assert by_word["cat"].recognized_count == single.recognized_count
    assert by_word["cat"].weekend_unrecognized_count == single.weekend_unrecognized_count


STATS = [
    ("k1", "cat", "t", "True", "4"),
    ("k2", "cat", "t", "False", "2"),
    ("k3", "cat", "t", "False", "3"),
    ("k4", "cat", "t", "False", "6"),
    ("k4", "cat", "t", "False", "6"),  # repeated row
    ("k5", "cat", "t", None, "1"),
    ("k6", "cat", "t", "False", "x"),
]
SHAPES = [("k1", "cat", "US"), ("k2", "cat", "GB"), ("k3", "cat", "US"), ("k4", "cat", "US"), ("k4", "cat", "US")]


def test_average_strokes(spark):
    stats = spark.createDataFrame(STATS, "key_id string, word string, timestamp string, recognized string, total_strokes string")
    row = S.average_strokes(stats, "cat").collect()[0]
    assert row.avg_strokes_recognized == 4.0
    assert row.avg_strokes_unrecognized == 4.25  # (2 + 3 + 6 + 6) / 4
    assert S.average_strokes(stats, "dog").collect()[0][1:] == (0.0, 0.0)


def test_sparse_counts_multiply_copies(spark):
    stats = spark.createDataFrame(STATS, "key_id string, word string, timestamp string, recognized string, total_strokes string")
    shapes = spark.createDataFrame(SHAPES, "key_id string, word string, countrycode string")
    got = {r.countrycode: r["count"] for r in S.sparse_counts_by_country(stats, shapes, "cat", 7).collect()}
    brute = {}
    for r in S.join_shapes(stats, shapes).collect():
        if r.word == "cat" and r.recognized is False and r.total_strokes is not None and r.total_strokes < 7:
            brute[r.countrycode] = brute.get(r.countrycode, 0) + 1
    assert got == brute == {"GB": 1, "US": 5}
