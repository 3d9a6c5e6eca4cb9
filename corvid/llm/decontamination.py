"""Find benchmark items inside documents, up to an edit budget."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import read_documents, small_batches

# Upper case and white space do not count as edits.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\t\n\v\f\r" else b for b in range(256))
ERROR_RATE = 0.08
# Items are searched for in blocks of this many bytes of text, which bounds the automaton on each worker.
BLOCK_BYTES = 8 << 20

MATCHES = "array<struct<item_id: bigint, start: bigint, end: bigint, edits: int>>"


def fold(text: str | None) -> str:
    """``text`` with one character per UTF-8 byte, lower-cased, and plain spaces."""
    return (text or "").encode().translate(FOLDED).decode("latin-1")


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    Myers' bit-parallel method: one integer holds a whole column of the
    distance matrix as its vertical differences, and one step per character
    updates all of it.
    """
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = {}
    for at, letter in enumerate(pattern):
        places[letter] = places.get(letter, 0) | 1 << at
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for at, letter in enumerate(text, 1):
        same = places.get(letter, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up)
        right_down = up & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
            if distance < best:
                best, end = distance, at
        right_up = right_up << 1
        right_down = right_down << 1
        up = (right_down | ~((diagonal) | right_up)) & full
        down = right_up & diagonal & full
    return best, end


def find_items(text: str, automaton, items: dict[int, str], budgets: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Items within their budgets in a folded text: number, start, end (bytes) and edits, the best place of each item."""
    places: dict[int, set[int]] = {}
    for end, hits in automaton.iter(text):
        for number, piece_end in hits:
            places.setdefault(number, set()).add(end + 1 - piece_end)
    found = []
    for number, starts in places.items():
        item, budget = items[number], budgets[number]
        best = None
        window_start, window_end = -1, -1
        for start in [*sorted(starts), None]:
            # Hits whose windows overlap are verified together.
            if start is not None and start - budget <= window_end and window_end >= 0:
                window_end = start + len(item) + budget
                continue
            if window_end >= 0:
                part = text[max(0, window_start) : window_end]
                edits, end = best_end(item, part)
                if edits <= budget and (best is None or edits < best[3]):
                    length = best_end(item[::-1], part[:end][::-1])[1]
                    best = (number, max(0, window_start) + end - length, max(0, window_start) + end, edits)
            if start is not None:
                window_start, window_end = start - budget, start + len(item) + budget
        if best:
            found.append(best)
    return sorted(found)


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, int, str]]]:
    """Numbered, folded benchmark items in blocks of bounded size."""
    block, size = [], 0
    for number, row in enumerate(items.toLocalIterator()):
        text = fold(row[1]).strip()
        if row[0] is None or not text:
            continue
        block.append((number, row[0], text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_rate: float = ERROR_RATE,
    into: str = "matches",
) -> DataFrame:
    """``docs`` with an array column ``into`` of the benchmark items that each text holds.

    An item of n bytes may differ by ``error_rate * n`` edits. It is cut into
    one more piece than that, so some piece is free of edits wherever the item
    occurs. An automaton over all pieces finds them in one pass over a text,
    and the bit-parallel edit distance verifies the surroundings. A match has
    the item's id, start and end in characters, and the edits.

    Case and kinds of white space are ignored. Items without an id or text are
    skipped, repeated items are reported each; null and empty texts hold no
    item. The benchmark is a stated set of queries: it is read in blocks, one
    pass over the documents for each. Other columns pass through; one already
    named ``into`` is replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)

    def matcher(block: list[tuple[int, int, str]]):
        shared = spark.sparkContext.broadcast(block)

        @F.arrow_udf(MATCHES)
        def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import ahocorasick

            names = {number: name for number, name, _ in shared.value}
            items = {number: text for number, _, text in shared.value}
            budgets = {number: int(len(text) * error_rate) for number, text in items.items()}
            pieces: dict[str, list[tuple[int, int]]] = {}
            for number, text in items.items():
                cuts = [len(text) * i // (budgets[number] + 1) for i in range(budgets[number] + 2)]
                for start, end in zip(cuts, cuts[1:]):
                    pieces.setdefault(text[start:end], []).append((number, end))
            automaton = ahocorasick.Automaton()
            for piece, places in pieces.items():
                automaton.add_word(piece, places)
            automaton.make_automaton()
            for texts in batches:
                out = []
                for raw in texts.cast(pa.binary()).to_pylist():
                    text = raw.translate(FOLDED).decode("latin-1") if raw else ""
                    out.append(
                        [
                            {"item_id": names[number], "start": len(raw[:a].decode(errors="ignore")), "end": len(raw[:b].decode(errors="ignore")), "edits": edits}
                            for number, a, b, edits in find_items(text, automaton, items, budgets)
                        ]
                    )
                yield pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])))

        return matches(text_column)

    found = [matcher(block) for block in item_blocks(benchmark.select(item_id, item_text))]
    return docs.withColumn(into, F.concat(*found) if found else F.from_json(F.lit("[]"), MATCHES))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the place and the number of edits."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = with_benchmark_matches(docs, read_benchmark(spark, tables_dir))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
