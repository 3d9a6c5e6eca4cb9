"""Sketch statistics read from text tables: stroke averages and the shape join.

``shape_stats`` (key_id, word, timestamp, recognized, total_strokes) and
``shapes`` (key_id, word, countrycode) arrive as text columns; values are
cast here, never at read time, so a bad value nulls one field, not a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.numeric import mean_half_up

INTEGER_TEXT = r"\A[0-9]+\z"


def recognized_flag(text: Column) -> Column:
    """'True' → true, 'False' → false, anything else → null."""
    return F.when(text == "True", True).when(text == "False", False)


def strokes_int(text: Column) -> Column:
    """total_strokes as int when the text is a decimal integer, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def typed_stats(stats: DataFrame) -> DataFrame:
    """shape_stats with ``recognized`` as boolean and ``total_strokes`` as int."""
    return stats.select(
        "key_id",
        "word",
        "timestamp",
        recognized_flag(F.col("recognized")).alias("recognized"),
        strokes_int(F.col("total_strokes")).alias("total_strokes"),
    )


def _kept(stats: DataFrame) -> DataFrame:
    return typed_stats(stats).filter(F.col("recognized").isNotNull() & F.col("total_strokes").isNotNull())


def _average_aggs() -> list[Column]:
    return [
        F.sum(F.when(F.col("recognized"), F.col("total_strokes").cast("bigint"))).alias("_sum_r"),
        F.count_if(F.col("recognized")).alias("n_recognized"),
        F.sum(F.when(~F.col("recognized"), F.col("total_strokes").cast("bigint"))).alias("_sum_u"),
        F.count_if(~F.col("recognized")).alias("n_unrecognized"),
    ]


def _averages(df: DataFrame) -> list[Column]:
    return [
        F.coalesce(mean_half_up("_sum_r", "n_recognized"), F.lit(0.0)).alias("avg_strokes_recognized"),
        F.coalesce(mean_half_up("_sum_u", "n_unrecognized"), F.lit(0.0)).alias("avg_strokes_unrecognized"),
    ]


def average_strokes(stats: DataFrame, word: str) -> DataFrame:
    """One row: mean strokes of recognized and unrecognized sketches of ``word``,
    half up to 5 decimals, 0 for an empty group."""
    agg = _kept(stats).filter(F.col("word") == F.lit(word)).agg(*_average_aggs())
    return agg.select(F.lit(word).alias("word"), *_averages(agg))


def average_strokes_by_word(stats: DataFrame) -> DataFrame:
    """Stroke means and group sizes for every word."""
    agg = _kept(stats).groupBy("word").agg(*_average_aggs())
    return agg.select("word", *_averages(agg), "n_recognized", "n_unrecognized")


def join_shapes(stats: DataFrame, shapes: DataFrame) -> DataFrame:
    """Inner join on key_id; word from the statistics side, country from shapes.

    Repeated rows multiply, as an equi-join does.
    """
    s = typed_stats(stats).select("key_id", "word", "recognized", "total_strokes")
    c = shapes.select("key_id", "countrycode")
    return s.join(c, "key_id").select("key_id", "word", "countrycode", "recognized", "total_strokes")


def sparse_counts_by_country(stats: DataFrame, shapes: DataFrame, word: str, strokes: int) -> DataFrame:
    """Per country, joined pairs of unrecognized sketches of ``word`` with fewer than
    ``strokes`` strokes; counted exactly as the join would, without building it.

    The statistics are first filtered and counted per key, so each row of
    ``shapes`` meets one row at most, whatever the number of copies.
    """
    qualifying = (
        stats.filter(
            (F.col("word") == F.lit(word))
            & (F.col("recognized") == "False")
            & (strokes_int(F.col("total_strokes")) < F.lit(int(strokes)))
        )
        .groupBy("key_id")
        .agg(F.count("*").alias("n_stats"))
    )
    return (
        shapes.select("key_id", "countrycode")
        .join(qualifying, "key_id")
        .groupBy("countrycode")
        .agg(F.sum("n_stats").alias("count"))
        .orderBy(F.col("countrycode").asc_nulls_first())
    )
