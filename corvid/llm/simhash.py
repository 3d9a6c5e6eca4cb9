"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import BROADCAST_VALUES, read_documents, small_batches
from corvid.operators.components import connected_components
from corvid.session import shared_dir

BITS = 64
ALL_BITS = 2**BITS - 1
# A bucket with more distinct fingerprints is split by further bits.
BUCKET_ROWS = 10_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit integer; 0 without words.

    ASCII letters are lower-cased and ASCII white space separates words. A
    bit is 1 if it is set in over half of the shingles' XXH64 values.
    """
    import xxhash

    digest = xxhash.xxh64_intdigest
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return digest(joined, 42)
    starts = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, starts[shingle_words:])], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides all differing bits of any two fingerprints within ``radius``.

    Every bit gets a non-zero vector of ``radius + 1`` bits, and mask ``v``
    keeps the bits whose vector has an odd overlap with ``v``. At most
    ``radius`` differing bits put at most ``radius`` linear conditions on
    ``v``, so some non-zero ``v`` meets them all and hides those bits. Each
    mask keeps about half of the bits.
    """
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((1 + bit % vectors) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that keep more bits, of which one at least still hides all differences that ``mask`` hides.

    The hidden bits are dealt into ``radius + 1`` pieces, and each new mask
    keeps one piece more: ``radius`` differing bits leave a piece untouched.
    """
    hidden = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in hidden[i :: radius + 1]) for i in range(radius + 1)]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Positions of linked pairs that connect whatever pairs within ``radius`` connect, one less than the group's size at most."""
    open_ = np.arange(len(prints))
    while len(open_) > 1:
        frontier, open_ = [open_[0]], open_[1:]
        while frontier and len(open_):
            at = frontier.pop()
            near = np.bitwise_count(prints[open_] ^ prints[at]) <= radius
            for other in open_[near]:
                yield at, other
            frontier.extend(open_[near])
            open_ = open_[~near]


def fingerprint_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs (a, b) of ids that connect whatever fingerprints within ``radius`` bits connect.

    ``prints`` has distinct fingerprints ``print`` with an id ``first_id``. Each
    goes to one bucket per covering mask, so every pair within the radius meets
    in some bucket. Buckets of more than ``bucket_rows`` fingerprints (32 at
    least) are split by finer masks until none is left; each split keeps all
    pairs together somewhere. A bucket gives the links that connect it rather
    than all its pairs.
    """
    spark = prints.sparkSession
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    keyed = lambda rows: rows.withColumn("key", F.col("print").bitwiseAND(F.col("bits")))
    buckets = keyed(prints.select("print", "first_id", F.explode(masks).alias("bits")))
    while True:
        full = buckets.groupBy("bits", "key").agg(F.count("*").alias("n")).filter(F.col("n") > max(bucket_rows, 32)).checkpoint()
        # As many as there are masks at most.
        found = [r["bits"] for r in full.select("bits").distinct().collect()]
        if not found:
            break
        finer = spark.createDataFrame([(m, [_signed(f) for f in finer_masks(m & ALL_BITS, radius)]) for m in found], "bits long, finer array<long>")
        split = full.join(F.broadcast(finer), "bits").select("bits", "key", "finer")
        split = F.broadcast(split) if full.count() <= BROADCAST_VALUES else split
        masks = F.coalesce("finer", F.array("bits"))
        buckets = keyed(buckets.join(split, ["bits", "key"], "left").select("print", "first_id", F.explode(masks).alias("bits"))).checkpoint()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Parts of the last run, which may go on in the next batch.
        kept: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if kept and (rows[:2, -1] == kept[0][:2, 0]).all():
                kept.append(rows)
                continue
            rows = np.concatenate([*kept, rows], axis=1)
            starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
            kept = [rows[:, starts[-1] :]]
            yield bucket_links(rows, starts)
        if kept:
            yield bucket_links(np.concatenate(kept, axis=1), np.array([0, sum(k.shape[1] for k in kept)]))

    def bucket_links(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        pairs: list[tuple[int, int]] = []
        for at in np.flatnonzero(np.diff(starts) > 1):
            run = rows[2:, starts[at] : starts[at + 1]]
            pairs += [(run[1, i], run[1, j]) for i, j in spanning_links(run[0].view(np.uint64), radius)]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    runs = buckets.select("bits", "key", "print", "first_id").repartition("bits", "key").sortWithinPartitions("bits", "key")
    return runs.mapInArrow(links, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest id reachable over links, the
    document's own included. Equal fingerprints collapse to their smallest id
    before they are compared, and no group is capped.

    Null texts and texts without words have fingerprint zero and are linked
    like any other. Rows with a null id keep their fingerprint and get the
    group's smallest id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared_dir(spark)

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    printed = docs.select(F.col(id_column).alias("id"), prints(text_column).alias("print")).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("id").alias("first_id"))
    components = connected_components(fingerprint_links(distinct.filter("first_id is not null"), radius), "a", "b")
    grouped = distinct.join(components, distinct["first_id"] == components["node"], "left").select(
        F.col("print").alias("group_print"), F.coalesce("component", "first_id").alias("component_id")
    )
    return printed.join(grouped, F.col("print") == F.col("group_print")).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose four-word SimHash fingerprints chain together over at most four differing bits."""
    return near_duplicate_groups(read_documents(spark, tables_dir))
