"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import read_documents, small_batches
from corvid.session import shared_dir

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words long, word_chars long, longest_word long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_doubled_words long"
)

# Occurrences that show no habit yet: a document is judged without that many.
FEW = 2
# Each rule bounds a measure from above. The first expression is what groups
# are measured by. The second is what the document answers for: the same
# without a few symbols, lines or words as long as its longest. In long texts
# the two hardly differ.
RULES = {
    "symbols_per_word": ("m.n_symbols / m.n_words", f"(m.n_symbols - {FEW}) / m.n_words"),
    "dup_line_share": ("m.n_dup_lines / m.n_lines", f"(m.n_dup_lines - {FEW}) / m.n_lines"),
    "chars_per_word": ("m.word_chars / m.n_words", f"(m.word_chars - {FEW} * m.longest_word) / (m.n_words - {FEW})"),
    "doubled_word_share": ("m.n_doubled_words / m.n_words", f"(m.n_doubled_words - {FEW}) / m.n_words"),
}
# The fence lies this many times the distance from the median to the ninth decile above the latter.
SPREADS = 4
# A source with this many documents has half a say in its fence, its language the other half.
EVEN_ROWS = 100
# Groups up to this number are broadcast; a threshold row takes under 100 bytes.
BROADCAST_GROUPS = 100_000


def measure(text: bytes | None) -> tuple[int, ...]:
    """The measures of one UTF-8 text, in the order of ``MEASURES``; zeros for null.

    Words are separated by ASCII white space. ``longest_word`` is a number of
    characters. ``n_lines`` are lines with a word, ``n_dup_lines`` those equal
    to an earlier one, ``n_repeat_words`` the words that lie in a five-word
    window found twice or more, and ``n_doubled_words`` those equal to the
    word before them.
    """
    words = text.split() if text else []
    if not words:
        return 0, 0, 0, sum(text.count(c) for c in SYMBOLS) if text else 0, 0, 0, 0, 0
    spaced = b" ".join(words).decode()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        first: dict[tuple, int] = {}
        inside = bytearray(len(words))
        mark = b"\1" * WINDOW
        for at, window in enumerate(windows):
            earlier = first.setdefault(window, at)
            if earlier != at:
                inside[at : at + WINDOW] = inside[earlier : earlier + WINDOW] = mark
        repeated = sum(inside)
    return (
        len(words),
        len(spaced) - len(words) + 1,
        max(map(len, spaced.split(" "))),
        sum(text.count(c) for c in SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        sum(map(eq, words, words[1:])),
    )


def with_quality(
    docs: DataFrame,
    text_column: str = "text",
    group_columns: tuple[str, str] = ("lang", "source"),
    into: str = "quality",
) -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``base_failed`` and ``kept``.

    A document fails the base rules with under 10 words or over 20 % of its
    words in repeated windows. The others meet thresholds that come from the
    data alone: per language and source, quantile sketches of each measure
    give an upper fence, the ninth decile plus four times its distance from
    the median. Sketches of sources merge into those of their language, whose
    fence bounds that of a source from above, so a source full of junk cannot
    raise its own bar. The more documents a source has, the more its own fence
    counts.

    Null texts have no words and fail. Null languages and sources are groups
    of their own. Rows are judged one by one, so repeated rows share a verdict;
    an empty table gives no rows. Other columns pass through; one already
    named ``into`` is replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared_dir(spark)

    names = [part.split()[0] for part in MEASURES.split(", ")]

    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        columns = zip(*map(measure, texts.cast(pa.binary()).to_pylist())) if len(texts) else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    measured = docs.select(
        F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group_columns)]).alias("g"),
        F.struct(*docs.columns).alias("doc"),
        measures(text_column).alias("m"),
    ).withColumn("base_failed", F.expr("m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words"))

    passed = measured.filter("not base_failed").select("g.*", *[F.expr(v).alias(k) for k, (v, _) in RULES.items()])
    sketches = passed.groupBy("g0", "g1").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in RULES])
    sketches = sketches.checkpoint()
    languages = sketches.groupBy(F.col("g0").alias("all0")).agg(*[F.kll_merge_agg_double(k).alias(f"{k}_all") for k in RULES])
    own_say = F.col("n") / (F.col("n") + EVEN_ROWS)
    limits = sketches.join(languages, F.expr("g0 <=> all0")).select(
        F.col("g0").alias("t0"),
        F.col("g1").alias("t1"),
        *[(_fence(f"{k}_all") - own_say * F.greatest(_fence(f"{k}_all") - _fence(k), F.lit(0.0))).alias(f"max_{k}") for k in RULES],
    )
    if sketches.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    within = F.lit(True)
    for k, (_, answered) in RULES.items():
        within &= F.expr(answered) <= F.col(f"max_{k}")
    judged = measured.join(limits, F.expr("g.g0 <=> t0 and g.g1 <=> t1"), "left")
    verdict = F.struct("m.*", "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
    return judged.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != into], verdict.alias(into))


def _fence(sketch: str) -> Column:
    middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.9))
    return high + SPREADS * (high - middle)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and keep those that pass the base rules and the thresholds of their language and source."""
    judged = with_quality(read_documents(spark, tables_dir))
    return judged.select("doc_id", "quality.*")
