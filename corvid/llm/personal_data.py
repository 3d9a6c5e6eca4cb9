"""Find personal data by its form, and further identifiers by the contexts that known ones stand in."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import read_documents, small_batches
from corvid.session import shared_dir

# Kinds in the order of their spans; the last one is found by context.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id")
SPANS = "array<struct<kind: string, start: int, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Strings that can be identifiers: six or more letters, digits and inner marks, with three digits.
CANDIDATE = re.compile(r"(?<![^\W_])[A-Za-z0-9](?:[._/-]?[A-Za-z0-9]){5,}+(?![^\W_])")
# Candidates that need no context: random-looking strings of 16 or more characters.
RANDOM_LENGTH, RANDOM_DIGITS, RANDOM_LETTERS = 16, 3, 2

# A pattern counts once it holds this many different instances, of which this share is known.
LEAST_INSTANCES = 5
LEAST_CONFIDENCE = 0.8
# Tables of up to this many rows, of about 100 bytes each, are broadcast to what they are joined to.
BROADCAST_ROWS = 300_000


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for at, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + at % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, leftmost first; each ``@`` is looked at once, so long texts take linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of addresses, IP numbers, cards and phone numbers, by kind and start."""
    found = [("email", a, b) for a, b in emails(text)]
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m.group().split("."))]
    for match in CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return found


def context(text: str, start: int) -> str:
    """What stands before ``start``, back to the beginning of the nearest word, in lower case."""
    before = text[max(0, start - 40) : start]
    at = len(before)
    while at and not before[at - 1].isalpha():
        at -= 1
    while at and before[at - 1].isalpha():
        at -= 1
    return " ".join(before[at:].lower().split()) + (" " if before[-1:].isspace() else "")


def candidates(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, bool]]:
    """Pattern, start, end and whether it is known, for everything that is or may be an identifier."""
    taken = sorted((a, b) for _, a, b in spans)
    for _, start, end in spans:
        yield context(text, start), start, end, True
    for match in CANDIDATE.finditer(text):
        digits = sum("0" <= c <= "9" for c in match.group())
        if digits < 3 or any(a < match.end() and match.start() < b for a, b in taken):
            continue
        length = match.end() - match.start()
        known = length >= RANDOM_LENGTH and digits >= RANDOM_DIGITS and length - digits >= RANDOM_LETTERS
        yield context(text, match.start()), *match.span(), known


def has_digit_or_at(text: str | None) -> bool:
    return bool(text) and ("@" in text or re.search("[0-9]", text) is not None)


def learn_patterns(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Contexts in which identifiers stand, bootstrapped from known ones: a table with the column ``pattern``.

    Every context is linked to the different strings that follow it. In each
    round a context's confidence is the mean score of its strings, and a
    string that is not known yet takes the highest confidence of its contexts;
    so strings found in one context vouch for the next one. Rounds end when
    they bring no new context.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared_dir(spark)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {
                (pattern, text[start:end], known)
                for text in batch.column(0).to_pylist()
                if has_digit_or_at(text)
                for pattern, start, end, known in candidates(text, base_spans(text))
            }
            columns = zip(*rows) if rows else ((), (), ())
            types = pa.string(), pa.string(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["pattern", "instance", "known"])

    graph = (
        docs.select(text_column)
        .mapInArrow(links, "pattern string, instance string, known boolean")
        .groupBy("pattern", "instance")
        .agg(F.max("known").cast("double").alias("known"))
        .checkpoint()
    )
    scored, n_before = graph.withColumn("score", F.col("known")), 0
    while True:
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count("*").alias("instances"))
        patterns = patterns.filter((F.col("instances") >= LEAST_INSTANCES) & (F.col("confidence") >= LEAST_CONFIDENCE)).checkpoint()
        # Scores only rise, so a pattern that was found stays.
        n_patterns = patterns.count()
        if n_patterns == n_before:
            return patterns.select("pattern")
        n_before = n_patterns
        vouched = graph.join(_sized(patterns, n_patterns), "pattern").groupBy("instance").agg(F.max("confidence").alias("vouched"))
        scored = graph.join(vouched, "instance", "left").select(
            "pattern", "instance", F.greatest("known", F.coalesce("vouched", F.lit(0.0))).alias("score")
        )


def _sized(rows: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(rows) if n_rows <= BROADCAST_ROWS else rows


def with_personal_data(docs: DataFrame, patterns: DataFrame, text_column: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with an array column ``into`` of spans: kind, start and end in characters, end exclusive.

    Addresses, IP numbers, cards and phone numbers are found by their form.
    Kind ``id`` are other identifiers: random-looking strings, and candidates
    behind one of ``patterns``. Spans are ordered by kind, then start; spans of
    different kinds may overlap. Null and empty texts have none. Other columns
    pass through; one already named ``into`` is replaced.

    Candidates meet the patterns in a join, and return to their texts by a
    digest of the text, so equal texts are looked up once.
    """
    small_batches(docs.sparkSession)
    shared_dir(docs.sparkSession)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            found = []
            if has_digit_or_at(text):
                found = base_spans(text)
                base = {(a, b) for _, a, b in found}
                found += [("id", a, b) for _, a, b, known in candidates(text, found) if known and (a, b) not in base]
            out.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
        return pa.array(out, SPAN_TYPE)

    def unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (digest, pattern, start, end)
                for digest, text in zip(*(c.to_pylist() for c in batch.columns))
                if has_digit_or_at(text)
                for pattern, start, end, known in candidates(text, base_spans(text))
                if not known
            ]
            columns = zip(*rows) if rows else ((), (), (), ())
            types = pa.string(), pa.string(), pa.int32(), pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["digest", "pattern", "start", "end"])

    digest = F.md5(F.col(text_column).cast("binary"))
    open_ = docs.select(digest, text_column).mapInArrow(unknown, "digest string, pattern string, start int, end int")
    behind = (
        open_.join(_sized(patterns, patterns.count()), "pattern")
        .groupBy(F.col("digest").alias("__digest"))
        .agg(F.array_sort(F.collect_set(F.struct(F.lit("id").alias("kind"), "start", "end"))).alias("__behind"))
        .checkpoint()
    )
    found = docs.withColumn(into, spans(text_column)).join(_sized(behind, behind.count()), digest == F.col("__digest"), "left")
    is_id = lambda s: s["kind"] == "id"
    ids = F.array_sort(F.concat(F.filter(into, is_id), "__behind"))
    merged = F.when(F.col("__behind").isNull(), F.col(into)).otherwise(F.concat(F.filter(into, lambda s: ~is_id(s)), ids))
    return found.withColumn(into, merged).drop("__digest", "__behind")


def redacted(docs: DataFrame, spans_column: str = "spans", text_column: str = "text") -> DataFrame:
    """``docs`` with each span of its text replaced by its kind in brackets; overlapping spans become one."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for span in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= done:
                    parts += [text[done : span["start"]], f"[{span['kind'].upper()}]"]
                done = max(done, span["end"])
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_column, replace(text_column, spans_column))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each form of personal data per document, all spans, and a digest of those found by form."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = with_personal_data(docs, learn_patterns(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
