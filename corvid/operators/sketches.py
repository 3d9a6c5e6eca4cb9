"""Hand-drawn sketch records: parsing, validation and per-word counts.

A sketch line is one JSON object with ``word``, ``countrycode``,
``timestamp``, ``recognized``, ``key_id`` and ``drawing`` (a list of
strokes, each ``[[x...], [y...]]``). Every operator here is a per-row
projection or filter followed by at most one grouped count, so the work is
a single scan plus a map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from corvid.functions import json as J

# Declared record schema of a sketch line.
SKETCH_SCHEMA = StructType(
    [
        StructField("word", StringType()),
        StructField("countrycode", StringType()),
        StructField("timestamp", StringType()),
        StructField("recognized", BooleanType()),
        StructField("key_id", StringType()),
        StructField("drawing", ArrayType(ArrayType(ArrayType(LongType())))),
    ]
)

# Fields a record must carry, in the order they are checked.
REQUIRED_FIELDS = ("word", "countrycode", "recognized", "key_id", "drawing")

# The JSON type of arrays of arrays of integer arrays, each of which may be empty.
INTEGER_STROKES = r"^ARRAY<(VOID|ARRAY<(VOID|ARRAY<(VOID|BIGINT)>)>)>$"

# Letters and whitespace only, as Unicode defines them; the four separator
# controls U+001C to U+001F also count as whitespace.
WORD_PATTERN = r"^[\p{L}\p{IsWhite_Space}\x{1C}-\x{1F}]*$"
KEY_ID_PATTERN = r"\A[0-9]{16}\z"
# Timestamp text after its last 4 characters (" UTC") are dropped.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SATURDAY, SUNDAY = 5, 6  # weekday(): Monday is 0


def parse_sketch_lines(lines: DataFrame) -> DataFrame:
    """Attach the parsed VARIANT ``_v`` and the object flag ``_object`` to each line."""
    return J.with_parsed(lines, "line", "_v").withColumn("_object", J.is_object(F.col("line"), F.col("_v")))


def _typed_fields(v: Column) -> list[Column]:
    drawing_type = SKETCH_SCHEMA["drawing"].dataType.simpleString()
    found = F.try_variant_get(v, "$.drawing", drawing_type)
    integers = J.json_type(J.field(v, "drawing")).rlike(INTEGER_STROKES) & F.forall(
        found, lambda stroke: stroke.isNotNull() & F.forall(stroke, lambda axis: axis.isNotNull() & F.forall(axis, lambda c: c.isNotNull()))
    )
    drawing = F.when(integers, found)
    return [
        J.string_value(J.field(v, "word")).alias("word"),
        J.string_value(J.field(v, "countrycode")).alias("countrycode"),
        J.string_value(J.field(v, "timestamp")).alias("timestamp"),
        J.boolean_value(J.field(v, "recognized")).alias("recognized"),
        J.string_value(J.field(v, "key_id")).alias("key_id"),
        drawing.alias("drawing"),
        F.size(drawing).alias("n_strokes"),
    ]


def sketch_records(lines: DataFrame) -> DataFrame:
    """Typed records of every line that is a JSON object.

    Values of the wrong JSON type become null: a numeric ``key_id``, a
    ``recognized`` of 0, 1 or text, a ``drawing`` with any number but integers. ``n_strokes`` is null with the drawing.
    """
    parsed = parse_sketch_lines(lines).filter("_object")
    out = parsed.select("line_no", *_typed_fields(F.col("_v")))
    return out.withColumn("n_strokes", F.when(F.col("drawing").isNotNull(), F.col("n_strokes")))


def _recognized_flag(value: Column) -> Column:
    """true/false for a JSON boolean or a number equal to 1/0; null otherwise."""
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(J.json_type(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when(J.is_number(value) & (number == 1.0), F.lit(True))
        .when(J.is_number(value) & (number == 0.0), F.lit(False))
    )


def _rejection_reason(v: Column, is_obj: Column) -> Column:
    word = J.field(v, "word")
    cc = J.field(v, "countrycode")
    key_id = J.field(v, "key_id")
    word_s, cc_s, key_s = J.string_value(word), J.string_value(cc), J.string_value(key_id)
    strokes = F.try_variant_get(v, "$.drawing", "array<array<variant>>")
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | ~J.present(J.field(v, name))
    word_ok = F.coalesce(word_s.rlike(WORD_PATTERN), F.lit(False))
    cc_ok = F.coalesce(
        (F.length(cc_s) == 2) & (F.upper(cc_s) == cc_s) & (F.lower(cc_s) != cc_s), F.lit(False)
    )
    recognized_ok = _recognized_flag(J.field(v, "recognized")).isNotNull()
    key_ok = F.coalesce(key_s.rlike(KEY_ID_PATTERN), F.lit(False))
    drawing_ok = F.coalesce(
        (F.size(strokes) >= 1) & F.forall(strokes, lambda s: F.size(s) == 2), F.lit(False)
    )
    return (
        F.when(~is_obj, "not_json")
        .when(missing, "missing_field")
        .when(~word_ok, "word")
        .when(~cc_ok, "countrycode")
        .when(~recognized_ok, "recognized")
        .when(~key_ok, "key_id")
        .when(~drawing_ok, "drawing")
    )


def validate_sketches(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Every line with ``valid`` and ``reason`` (the first failing rule, null if valid).

    Rules in order: ``not_json``, ``missing_field`` (absent or null),
    ``word`` (letters and whitespace), ``countrycode`` (two characters, all
    cased ones upper case, at least one cased), ``recognized`` (true, false,
    1 or 0), ``key_id`` (16 decimal digits as text), ``drawing`` (at least one
    stroke, each of exactly two arrays).
    """
    parsed = parse_sketch_lines(lines)
    reason = _rejection_reason(F.col("_v"), F.col("_object"))
    extra = ["line"] if keep_line else []
    return parsed.select("line_no", reason.isNull().alias("valid"), reason.alias("reason"), *extra)


def valid_sketches(lines: DataFrame) -> DataFrame:
    """Valid sketches with the fields the counting jobs read.

    Columns: ``line_no``, ``word``, ``countrycode``, ``recognized`` (from
    true/false/1/0), ``timestamp``, ``first_x``, ``first_y`` (first point
    of the first stroke, null when either array is empty), ``key_id``,
    ``n_strokes``.
    """
    parsed = parse_sketch_lines(lines)
    v = F.col("_v")
    reason = _rejection_reason(v, F.col("_object"))
    return parsed.filter(reason.isNull()).select(
        "line_no",
        J.string_value(J.field(v, "word")).alias("word"),
        J.string_value(J.field(v, "countrycode")).alias("countrycode"),
        _recognized_flag(J.field(v, "recognized")).alias("recognized"),
        J.string_value(J.field(v, "timestamp")).alias("timestamp"),
        F.try_variant_get(v, "$.drawing[0][0][0]", "double").alias("first_x"),
        F.try_variant_get(v, "$.drawing[0][1][0]", "double").alias("first_y"),
        J.string_value(J.field(v, "key_id")).alias("key_id"),
        F.size(F.try_variant_get(v, "$.drawing", "array<variant>")).alias("n_strokes"),
    )


def sketch_facts(lines: DataFrame) -> DataFrame:
    """One row of text columns per key_id of the valid sketches, from its first line.

    Columns: key_id, word, countrycode, timestamp, recognized ('True' or
    'False') and total_strokes.
    """
    facts = F.struct(
        "word",
        "countrycode",
        "timestamp",
        F.when(F.col("recognized"), "True").otherwise("False").alias("recognized"),
        F.col("n_strokes").cast("string").alias("total_strokes"),
    )
    return valid_sketches(lines).groupBy("key_id").agg(F.min_by(facts, "line_no").alias("facts")).select("key_id", "facts.*")


def drawn_on_weekend(timestamp: Column) -> Column:
    """The timestamp, less its last 4 characters, parses with 1-6 fraction digits
    and falls on Saturday or Sunday. Text without a fraction never qualifies."""
    text = F.substring(timestamp, F.lit(1), F.greatest(F.length(timestamp) - 4, F.lit(0)))
    parsed = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    # The weekday of the written calendar date, independent of the session time zone.
    day = F.weekday(F.to_date(F.substring(text, 1, 10)))
    return F.coalesce(F.when(parsed.isNotNull(), day.isin(SATURDAY, SUNDAY)), F.lit(False))


def for_word(df: DataFrame, word: str) -> DataFrame:
    """Exact, case-sensitive word match."""
    return df.filter(F.col("word") == F.lit(word))


def _recognition_aggs() -> list[Column]:
    return [
        F.count_if(F.col("recognized")).alias("recognized_count"),
        F.count_if(~F.col("recognized") & drawn_on_weekend(F.col("timestamp"))).alias(
            "weekend_unrecognized_count"
        ),
    ]


def recognition_counts(valid: DataFrame, word: str) -> DataFrame:
    """One row: recognized sketches of ``word`` and unrecognized ones drawn on a weekend."""
    counts = for_word(valid, word).agg(*_recognition_aggs())
    return counts.select(F.lit(word).alias("word"), "recognized_count", "weekend_unrecognized_count")


def recognition_counts_by_word(valid: DataFrame) -> DataFrame:
    """The two recognition counts for every word with a valid sketch."""
    return valid.groupBy("word").agg(*_recognition_aggs())


def starts_beyond(valid: DataFrame, k: float) -> DataFrame:
    """Sketches whose first point is strictly farther than ``k`` from the origin."""
    x, y = F.col("first_x"), F.col("first_y")
    return valid.filter(x.isNotNull() & y.isNotNull() & (F.sqrt(x * x + y * y) > F.lit(float(k))))


def distant_counts_by_country(valid: DataFrame, word: str, k: float) -> DataFrame:
    """Per country, sketches of ``word`` starting beyond ``k``; zero counts give no row."""
    distant = starts_beyond(for_word(valid, word), k)
    return distant.groupBy("countrycode").agg(F.count("*").alias("count")).orderBy("countrycode")


def distant_counts_by_word_country(valid: DataFrame, k: float) -> DataFrame:
    """Per word and country, sketches starting beyond ``k``."""
    return starts_beyond(valid, k).groupBy("word", "countrycode").agg(F.count("*").alias("count"))


def stroke_profile(lines: DataFrame) -> DataFrame:
    """(word, n_strokes, sketches, recognized_share, mean_points_per_stroke) over valid sketches.

    Points of a stroke are the length of its x array; the mean is over all
    strokes of the group's sketches.
    """
    parsed = parse_sketch_lines(lines)
    v = F.col("_v")
    strokes = F.try_variant_get(v, "$.drawing", "array<array<variant>>")
    points = F.aggregate(
        F.transform(strokes, lambda s: F.coalesce(F.size(F.try_variant_get(s[0], "$", "array<variant>")), F.lit(0))),
        F.lit(0).cast("bigint"),
        lambda acc, n: acc + n,
    )
    valid = parsed.filter(_rejection_reason(v, F.col("_object")).isNull()).select(
        J.string_value(J.field(v, "word")).alias("word"),
        F.size(strokes).alias("n_strokes"),
        _recognized_flag(J.field(v, "recognized")).alias("recognized"),
        points.alias("points"),
    )
    return valid.groupBy("word", "n_strokes").agg(
        F.count("*").alias("sketches"),
        (F.count_if("recognized") / F.count("*")).alias("recognized_share"),
        (F.sum("points") / F.sum("n_strokes")).alias("mean_points_per_stroke"),
    )
