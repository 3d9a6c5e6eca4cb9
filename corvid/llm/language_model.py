"""Score running text with a mixture of hashed-context bit predictors."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import in_fold, read_documents, small_batches
from corvid.session import shared_dir

# How many words before the predicted one each predictor sees, and how many letters within a word that is spelled out.
WORD_ORDERS = (0, 1, 2)
LETTER_ORDERS = (1, 2, 4)
N_PREDICTORS = len(WORD_ORDERS)
# One slot of each predictor per so many bytes of training text, rounded up to a power of two.
BYTES_PER_SLOT = 256
LEAST_SLOT_BITS = 16
BLOCKS = 64
# Each learner reads about so many bytes of training text.
SHARE_BYTES = 64 << 20
# Texts are gathered until they hold this many bytes.
STEP_BYTES = 1 << 15
# So many symbols are worked on at once, so that what is derived from them stays in a core's own cache.
PIECE = 2048
# Workers know the counts of tokens with this share of all tokens, as many as its inverse at most.
COMMON_SHARE = 2e-6
REMEMBERED_WORDS = 500_000

# Added to both counts of a slot.
FLOOR = 0.05
# Levels of how often a context was seen; those of the last two predictors pick the weights, apart for words and letters.
LEVELS = 8
GATES = 2 * LEVELS * LEVELS
KNOTS = 33
# What a step leaves of the curvature that earlier steps gathered.
MEMORY = 0.95
# An empty token ends each text; an end mark follows every word that is spelled out.
END_OF_WORD, END_OF_TEXT = b" ", b""
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Counts are stored as one of 256 steps, exact up to 63.
COUNT_STEPS = np.concatenate([np.arange(64), np.geomspace(64, 2**40, 192)])
# What is known of a text before its rare tokens are looked up.
SUMS = ("n_tokens", "n_known", "base_sum", "bits", "n_bytes")


def binary_code(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A Huffman code, which gives heavy symbols few bits: each one's number of bits, and all nodes and bits in a row."""
    n = len(weights)
    parent, side = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.uint8)
    heap = list(zip(weights.tolist(), range(n)))
    heapq.heapify(heap)
    for node in range(n, 2 * n - 1):
        (a, zero), (b, one) = heapq.heappop(heap), heapq.heappop(heap)
        parent[zero] = parent[one] = node
        side[one] = 1
        heapq.heappush(heap, (a + b, node))
    symbol, at = np.arange(n), np.arange(n)
    steps = []
    while len(at := at[inner := parent[at] > 0]):
        symbol = symbol[inner]
        steps.append((symbol, parent[at], side[at]))
        at = parent[at]
    symbols, nodes, bits = (np.concatenate(c) for c in zip(*steps)) if steps else (np.zeros(0, np.int64),) * 3
    order = np.argsort(symbols, kind="stable")
    return np.bincount(symbols, minlength=n), nodes[order], bits[order].astype(np.uint8)


@dataclass
class Tokens:
    """The tokens of a batch of texts: the distinct ones, and which of them follow each other in each text."""

    distinct: pa.BinaryArray
    numbers: np.ndarray
    sizes: np.ndarray
    text_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Words, then the end of each text; ASCII upper case is folded."""
        plain = pc.fill_null(pc.cast(texts, options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)), "")
        # White space after the last word parts it from an empty token.
        ended = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(plain, "", " "))
        lists = pc.ascii_split_whitespace(pc.ascii_lower(ended))
        found = lists.flatten().dictionary_encode()
        return cls(found.dictionary.cast(pa.binary()), found.indices.to_numpy(), lists.value_lengths().to_numpy(), pc.binary_length(plain).to_numpy())

    def groups(self) -> Iterator[slice]:
        """Neighbouring texts of about ``STEP_BYTES`` together; a longer text stands alone."""
        first = size = 0
        for at, n_bytes in enumerate(self.text_bytes.tolist(), 1):
            size += n_bytes
            if size >= STEP_BYTES or at == len(self.sizes):
                yield slice(first, at)
                first, size = at, 0

    def spelled(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters of some of the distinct tokens in a row, an end mark after each, and where each begins and the last one ends."""
        marked = pc.binary_join_element_wise(self.distinct, b"", END_OF_WORD).take(pa.array(numbers))
        ends = np.append(0, np.cumsum(pc.binary_length(marked).to_numpy(), dtype=np.int64))
        return np.frombuffer(b"".join(marked.to_numpy(zero_copy_only=False)), np.uint8), ends


@dataclass
class Code:
    """Tokens as symbols, and each symbol as a path of binary decisions.

    The common tokens come first, then the escape before a word that is
    spelled out, then the 256 bytes to spell it. The end of a text is common.
    """

    symbols: dict[bytes, int]
    lengths: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, counts: dict[bytes, int], others: int) -> Code:
        """A code for tokens that occur so often, next to so many ``others``, which are taken to have letters as the common ones do."""
        # An end mark for each word, and one line end.
        letters = np.bincount(np.frombuffer(b"\n" + END_OF_WORD.join(counts), np.uint8), minlength=256) + 0.1
        words = binary_code(np.array([*counts.values(), others + 1], float))
        spelling = binary_code(letters)
        lengths = np.concatenate([words[0], spelling[0]])
        nodes = np.concatenate([words[1], spelling[1] + 2 * len(words[0])]).astype(np.uint64)
        return cls(
            {token: i for i, token in enumerate(counts)},
            lengths,
            np.cumsum(lengths) - lengths,
            nodes * np.uint64(0xD6E8FEB86659FD93),
            np.concatenate([words[2], spelling[2]]),
        )

    def words(self, tokens: Tokens) -> np.ndarray:
        """The symbol of each token, the escape for those that are spelled out."""
        distinct = tokens.distinct.to_numpy(zero_copy_only=False).tolist()
        return np.fromiter(map(self.symbols.get, distinct, repeat(len(self.symbols))), np.int64, len(distinct))[tokens.numbers]

    def read(self, tokens: Tokens, words: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Of each group of texts: which they are, their symbols, each predictor's context for each, and the text that each belongs to.

        Spelled-out letters come after the symbols of all words.
        """
        escape = len(self.symbols)
        unknown = np.flatnonzero(words == escape)
        letters, begins = tokens.spelled(tokens.numbers[unknown])
        ends = np.append(0, np.cumsum(tokens.sizes, dtype=np.int64))
        for group in tokens.groups():
            start, stop = ends[group.start], ends[group.stop]
            first, last = np.searchsorted(unknown, (start, stop))
            own, sizes, letter_sizes = words[start:stop], tokens.sizes[group], np.diff(begins[first : last + 1])
            spelled = letters[begins[first] : begins[last]].astype(np.int64) + escape + 1
            owner = np.repeat(np.arange(len(sizes)), sizes)
            hashes = [contexts(own, sizes, WORD_ORDERS), contexts(spelled, letter_sizes, LETTER_ORDERS)]
            owners = np.concatenate([owner, np.repeat(owner[unknown[first:last] - start], letter_sizes)])
            yield group, np.concatenate([own, spelled]), np.concatenate(hashes, axis=1), owners

    def decisions(self, symbols: np.ndarray, hashes: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every bit of every symbol: how many each symbol has, each predictor's slot for each bit, and the bit."""
        lengths = self.lengths[symbols]
        step = np.repeat(self.starts[symbols] - np.cumsum(lengths) + lengths, lengths)
        step += np.arange(len(step))
        slots = np.repeat(hashes, lengths, axis=1)
        slots ^= self.nodes[step]
        slots *= MULTIPLIER
        slots >>= np.uint64(64 - slot_bits)
        return lengths, slots.view(np.int64), self.bits[step]


def contexts(symbols: np.ndarray, sizes: np.ndarray, orders: tuple[int, ...]) -> np.ndarray:
    """A hash of the last few symbols before each one, for each of ``orders``; ``sizes`` part them into sequences."""
    begins = np.cumsum(sizes) - sizes
    values = symbols.astype(np.uint64) + np.uint64(1)
    hashes = np.zeros((len(orders), len(symbols)), np.uint64)
    shifted = np.zeros(len(symbols), np.uint64)
    for back in range(1, max(orders) + 1):
        before = np.zeros(len(symbols), np.uint64)
        before[back:] = values[:-back]
        for ahead in range(back):
            before[(begins + ahead)[ahead < sizes]] = 0
        shifted = shifted * MULTIPLIER + before
        if back in orders:
            hashes[orders.index(back)] = shifted
    return (hashes ^ (hashes >> np.uint64(29))) * MULTIPLIER + np.array(orders, np.uint64)[:, None]


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(FLOOR)) / (zeros + np.float32(FLOOR)))


def level(seen: np.ndarray) -> np.ndarray:
    """0 for a new context, 1 from one count on, then one more for each fourfold count; read off the exponent of a 32-bit float."""
    return np.minimum(((seen + np.float32(1)).view(np.int32) >> 24) - 63, LEVELS - 1).astype(np.uint8)


def gates(second: np.ndarray, last: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    """Which weights a bit takes, by the levels of the last two predictors and whether it spells a word."""
    return (spelled * np.uint8(LEVELS * LEVELS) + second * np.uint8(LEVELS) + last).astype(np.int64)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def mix(weights: np.ndarray, inputs: list[np.ndarray], gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sum of the predictors' log odds, and its cell in the table that refines it."""
    mixed = weights[0][gate] * inputs[0]
    for own, x in zip(weights[1:], inputs[1:]):
        mixed += own[gate] * x
    # The nearest knot, since a whole number drops its fraction.
    knot = mixed * np.float32((KNOTS - 1) / 24)
    knot += np.float32(KNOTS / 2)
    cell = np.clip(knot, 0, KNOTS - 0.5, out=knot).astype(np.int64)
    cell += gate * KNOTS
    return mixed, cell


class Learner:
    """Learns from running text: each step is predicted from what came before it, then counted.

    ``tables`` holds the ones of a slot in the upper and the zeros in the lower
    32 bits, which one share of the texts never fills. ``cells`` counts bits
    and ones by what was predicted.
    """

    def __init__(self, code: Code | None, slot_bits: int):
        self.code, self.slot_bits = code, slot_bits
        self.tables = np.zeros((N_PREDICTORS, 1 << slot_bits), np.uint64)
        self.weights = np.full((N_PREDICTORS, GATES), 1.5 / N_PREDICTORS, np.float32)
        self.curvature = np.ones((N_PREDICTORS, GATES))
        self.bits = np.zeros(GATES)
        self.cells = np.zeros((2, GATES * KNOTS))

    def learn(self, texts: pa.Array) -> None:
        tokens = Tokens.of(texts)
        for _, symbols, hashes, _ in self.code.read(tokens, self.code.words(tokens)):
            self.step(symbols, hashes)

    def step(self, symbols: np.ndarray, hashes: np.ndarray) -> None:
        slopes, curvature = np.zeros((2, N_PREDICTORS, GATES))
        read = []
        for at in range(0, len(symbols), PIECE):
            piece = symbols[at : at + PIECE]
            lengths, slots, ones = self.code.decisions(piece, hashes[:, at : at + PIECE], self.slot_bits)
            # The lower half of a slot comes first in memory.
            pairs = [table[own].view("<u4").reshape(-1, 2).T.astype(np.float32) for table, own in zip(self.tables, slots)]
            inputs = [log_odds(*pair) for pair in pairs]
            gate = gates(level(np.add(*pairs[-2])), level(np.add(*pairs[-1])), np.repeat(piece > len(self.code.symbols), lengths))
            mixed, cell = mix(self.weights, inputs, gate)
            p = squash(mixed)
            error, spread = ones - p, p * (1 - p)
            for k, x in enumerate(inputs):
                slopes[k] += np.bincount(gate, error * x, GATES)
                curvature[k] += np.bincount(gate, spread * x * x, GATES)
            zeros_ones = np.bincount(2 * cell + ones, minlength=2 * GATES * KNOTS).reshape(-1, 2)
            seen = zeros_ones.sum(1)
            self.bits += seen.reshape(GATES, KNOTS).sum(1)
            self.cells += seen, zeros_ones[:, 1]
            read.append((slots, np.uint64(1) << (ones.astype(np.uint64) << np.uint64(5))))
        self.curvature = MEMORY * self.curvature + curvature
        self.weights += slopes / (N_PREDICTORS * (self.curvature + 1))
        for slots, added in read:
            for table, own in zip(self.tables, slots):
                np.add.at(table, own, added)


def slot_bits_for(n_bytes: int, most: int) -> int:
    """Slots of each predictor's table, as a power of two, for so many bytes of training text."""
    return min(most, max(LEAST_SLOT_BITS, (n_bytes // BYTES_PER_SLOT).bit_length()))


def stored(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Both counts of each slot as steps of ``COUNT_STEPS``, in 16 bits."""
    zeros, ones = (np.searchsorted(COUNT_STEPS, c, "right") - 1 for c in (zeros, ones))
    return (ones << 8 | zeros).astype(np.uint16)


def finished(tables: np.ndarray, weights: np.ndarray, cells: np.ndarray) -> dict[str, np.ndarray]:
    """What scoring needs: stored counts with what each pair of them means, weights, and refined probabilities."""
    ones, zeros = (c.ravel().astype(np.float32) for c in np.meshgrid(COUNT_STEPS, COUNT_STEPS, indexing="ij"))
    expected = np.tile(squash(np.linspace(-12, 12, KNOTS)), GATES)
    refined = (cells[1] + 20 * expected) / (cells[0] + 20)
    return {
        "tables": tables,
        "odds": log_odds(zeros, ones),
        "levels": level(zeros + ones),
        "weights": weights.astype(np.float32),
        "refined": refined.astype(np.float32),
    }


def text_bits(code: Code, model: dict, tokens: Tokens, words: np.ndarray) -> np.ndarray:
    """The cost of each tokenized text in bits."""
    slot_bits = model["tables"].shape[1].bit_length() - 1
    costs = np.zeros(len(tokens.sizes))
    for group, symbols, hashes, owner in code.read(tokens, words):
        for at in range(0, len(symbols), PIECE):
            piece = symbols[at : at + PIECE]
            lengths, slots, ones = code.decisions(piece, hashes[:, at : at + PIECE], slot_bits)
            pairs = [table[own] for table, own in zip(model["tables"], slots)]
            gate = gates(model["levels"][pairs[-2]], model["levels"][pairs[-1]], np.repeat(piece > len(code.symbols), lengths))
            mixed, cell = mix(model["weights"], [model["odds"][pair] for pair in pairs], gate)
            p = np.clip((squash(mixed) + model["refined"][cell]) / 2, 1e-6, 1 - 1e-6)
            # The probability of the bit that came.
            p = np.abs(p + ones - 1)
            costs[group] += np.bincount(np.repeat(owner[at : at + PIECE], lengths), -np.log2(p), group.stop - group.start)
    return costs


def count_tokens(docs: DataFrame, text_column: str, training: str) -> DataFrame:
    """How often each token occurs in training texts, and in all."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[pa.Table] = []
        for batch in batches:
            tokens = Tokens.of(batch.column(0))
            train = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), tokens.sizes)
            numbers = [np.bincount(n, minlength=len(tokens.distinct)) for n in (tokens.numbers[train], tokens.numbers)]
            seen.append(pa.table([tokens.distinct, *numbers], names))
            if sum(map(len, seen)) > REMEMBERED_WORDS:
                seen = [merged(seen)]
                if len(seen[0]) > REMEMBERED_WORDS // 2:
                    yield from seen.pop().to_batches()
        if seen:
            yield from merged(seen).to_batches()

    def merged(seen: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(seen).group_by("token", use_threads=False).aggregate([(n, "sum") for n in names[1:]])
        return sums.select(["token", "n_train_sum", "n_all_sum"]).rename_columns(names)

    names = ["token", "n_train", "n_all"]
    pairs = docs.select(F.col(text_column).cast("binary"), training)
    return (
        pairs.mapInArrow(counts, "token binary, n_train long, n_all long")
        .groupBy("token")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))
    )


def merged_counts(packed: np.ndarray, sums: np.ndarray | None) -> np.ndarray:
    """Zeros and ones of packed slots, added to ``sums`` in 64 bits each."""
    found = np.stack([packed & np.uint64(0xFFFFFFFF), packed >> np.uint64(32)])
    return found if sums is None else sums + found


def fit(texts: DataFrame, code: Code, slot_bits: int, n_bytes: int) -> dict[str, np.ndarray]:
    """Predictor tables and mixing weights from the running text of all rows of the frame (id, text).

    Texts are dealt by their id into shares of about ``SHARE_BYTES``, whatever
    the cluster, and one learner reads each share. Counts are added up by
    block; weights are averaged by the bits they were used for.
    """
    spark = texts.sparkSession
    shape = (N_PREDICTORS, GATES)
    shared = spark.sparkContext.broadcast(code)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = None
        for batch in batches:
            learner = learner or Learner(shared.value, slot_bits)
            learner.learn(batch.column(0))
        if learner:
            for block, counts in enumerate(np.split(learner.tables.ravel(), BLOCKS)):
                yield row(block, counts)
            yield row(BLOCKS, np.concatenate([(learner.weights * learner.bits).ravel(), learner.bits, learner.cells.ravel()]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, raw in zip(*batch.columns):
                block = block.as_py()
                if block < BLOCKS:
                    sums[block] = merged_counts(np.frombuffer(raw.as_buffer(), np.uint64), sums.get(block))
                else:
                    sums[block] = np.frombuffer(raw.as_buffer()) + sums.get(block, 0)
        for block, values in sums.items():
            yield row(block, stored(*values) if block < BLOCKS else values)

    def row(block: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["block", "sums"])

    dealt = texts.withColumn("place", F.xxhash64("id", F.length("text"))).repartition(n_bytes // SHARE_BYTES + 1, "place")
    shares = dealt.sortWithinPartitions("place").select(F.col("text").cast("binary"))
    summed = shares.mapInArrow(learn, "block int, sums binary").repartition("block").mapInArrow(add, "block int, sums binary")
    tables = np.zeros((BLOCKS, (N_PREDICTORS << slot_bits) // BLOCKS), np.uint16)
    new = Learner(None, 0)
    weights, cells = new.weights, new.cells
    for found in summed.toLocalIterator():
        if found["block"] < BLOCKS:
            tables[found["block"]] = np.frombuffer(found["sums"], np.uint16)
        else:
            used, bits, cells = np.split(np.frombuffer(found["sums"]), [weights.size, weights.size + GATES])
            weights = np.where(bits > 0, used.reshape(shape) / np.maximum(bits, 1), weights)
            cells = cells.reshape(2, -1)
    return finished(tables.reshape(N_PREDICTORS, -1), weights, cells)


def score_texts(
    docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text", most_slot_bits: int = 24
) -> DataFrame:
    """Log probabilities of texts under a model learned from those rows where the column ``training`` is true.

    One row per document: its id, n_tokens, n_known (tokens that occur in
    training texts), train_tokens, base_score (add-one word frequencies) and
    score (the mixed model), both as base-10 logarithms, and bits_per_byte
    (the model's cost of the text, tokens parted by one white space each).

    The mixed model takes a text as binary decisions: each common word is a
    path in a code tree, others are spelled out. Every bit is predicted from
    several hashed contexts, the last words or letters. Counts and mixing
    weights come from the running text of all training rows; weights depend
    on how well the longest contexts are known, and a last table refines the
    result.

    Tables grow with the training texts up to ``2 ** most_slot_bits`` slots for
    each context. A slot takes 24 bytes of a worker's memory while learning and
    6 while scoring, over all contexts together.

    A null or empty text is one end mark. Repeated ids, null included, have a
    row each. Without training texts, base_score rests on add-one alone and
    the predictors know nothing. An empty table gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared_dir(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(training).alias("training"))
    vocabulary = count_tokens(texts, "text", "training").checkpoint()
    totals = vocabulary.agg(
        F.sum("n_train").alias("n"),
        F.sum("n_all").alias("n_all"),
        F.count_if(F.expr("n_train > 0")).alias("v"),
        F.sum(F.col("n_train") * (F.octet_length("token") + 1)).alias("bytes"),
    ).first()
    train_tokens, room = totals["n"] or 0, (totals["n"] or 0) + (totals["v"] or 0) + 1
    scored = vocabulary.withColumn("base", F.log10((F.col("n_train") + 1) / F.lit(float(room))))
    often = F.col("n_all") >= COMMON_SHARE * (totals["n_all"] or 0)
    common = scored.filter(often | (F.col("token") == F.lit(END_OF_TEXT))).orderBy("token").collect()
    counts = {bytes(r["token"]): r["n_train"] for r in common}
    code, n_bytes = Code.of(counts, train_tokens - sum(counts.values())), totals["bytes"] or 0
    model = fit(texts.filter("training").select("id", "text"), code, slot_bits_for(n_bytes, most_slot_bits), n_bytes)
    # Of each common token whether it is known, and its base score; the escape stands for all others.
    facts = np.array([*[(r["n_train"] > 0, r["base"]) for r in common], (0, 0)], float)
    shared = spark.sparkContext.broadcast((code, model, facts))

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with a text's score and the sums over its common tokens, and one for each other token."""
        code, model, facts = shared.value
        for batch in batches:
            n, escape = len(batch), len(facts) - 1
            tokens = Tokens.of(batch.column(2))
            words = code.words(tokens)
            begins = np.cumsum(tokens.sizes, dtype=np.int64) - tokens.sizes
            n_bytes = pc.binary_length(tokens.distinct).to_numpy()[tokens.numbers] + 1
            known, base = (np.add.reduceat(fact[words], begins) for fact in facts.T)
            sums = [tokens.sizes, known, base, text_bits(code, model, tokens, words), np.add.reduceat(n_bytes, begins, dtype=np.int64)]
            rare = words == escape
            pairs = np.repeat(np.arange(n), tokens.sizes)[rare] * len(tokens.distinct) + tokens.numbers[rare]
            pairs, numbers = np.unique(pairs, return_counts=True)
            places, others = np.divmod(pairs, len(tokens.distinct))
            # Main rows have a token of their own, which spreads them evenly and is none of any text.
            keys = batch.column(0).take(pa.array(np.concatenate([np.arange(n), places])))
            own = pa.array([b"\n%d" % key for key in batch.column(0).to_pylist()], pa.binary())
            ids = pa.concat_arrays([batch.column(1), pa.nulls(len(others), batch.column(1).type)])
            rest = np.zeros(len(others))
            columns = [pa.array(np.concatenate([c, rest]).astype(float if name in ("base_sum", "bits") else np.int64)) for name, c in zip(SUMS, sums)]
            yield pa.RecordBatch.from_arrays(
                [keys, ids, pa.concat_arrays([own, tokens.distinct.take(pa.array(others))]), pa.array(np.concatenate([np.zeros(n, np.int64), numbers])), *columns],
                ["key", "id", "token", "n", *SUMS],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    rows = texts.select(F.monotonically_increasing_id().alias("key"), "id", F.col("text").cast("binary")).mapInArrow(
        add_common, f"key long, id {id_type}, token binary, n long, n_tokens long, n_known long, base_sum double, bits double, n_bytes long"
    )
    joined = rows.join(scored.select("token", "n_train", "base"), "token", "left")
    bits = F.sum("bits")
    return joined.groupBy("key").agg(
        F.any_value("id", True).alias(id_column),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n_train") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_sum") + F.coalesce(F.col("n") * F.col("base"), F.lit(0.0))).alias("base_score"),
        (bits * -math.log10(2)).alias("score"),
        (bits / F.sum("n_bytes")).alias("bits_per_byte"),
    ).drop("key")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out seventh of them."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    scores = score_texts(docs.withColumn("training", ~held_out), "training")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
