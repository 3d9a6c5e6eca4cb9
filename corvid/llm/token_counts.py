"""Count the tokens of a byte-level BPE vocabulary with finite-state transducers."""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.bpe import byte_characters, read_vocabulary
from corvid.llm.texts import read_documents, small_batches

CHUNK = 64
REMEMBERED_PIECES = 300_000
MOST_STATES = 300_000

# Symbols of the splitter: what a character is, given what follows it. Space
# and gap are white space before a non-space, run is white space before more
# of it or the end; short and long are apostrophes before s, t, m, d and
# before re, ve, ll.
LETTER, NUMBER, OTHER, SHORT, LONG, RUN, GAP, SPACE, BREAK = range(9)
# States of the splitter: what the current piece may still take.
FREE, LETTERS, NUMBERS, OTHERS, ANY, SPACES, ONE, TWO = range(8)


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, for each state and symbol.

    Pieces are, in order of preference: 's 't 're 've 'm 'll 'd; letters,
    digits or other characters, each with at most one space before; white
    space up to the last one before a non-space; white space.
    """
    after, starts = np.zeros((8, 9), np.uint8), np.ones((8, 9), np.uint8)
    for state in range(8):
        for symbol, own in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (SHORT, OTHERS), (LONG, OTHERS)):
            joins = state in (own, ANY)
            contraction = {SHORT: ONE, LONG: TWO}.get(symbol)
            after[state, symbol] = own if joins or contraction is None else contraction
            starts[state, symbol] = not joins
            if state in (ONE, TWO):
                after[state, symbol], starts[state, symbol] = (FREE, ONE)[state == TWO], 0
        after[state, [RUN, GAP, SPACE, BREAK]] = SPACES, FREE, ANY, FREE
    starts[SPACES, RUN] = 0
    return after, starts


def character_kinds() -> np.ndarray:
    """Letter, number, white space (``RUN``) or other, for every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            kinds[code] = LETTER if category == "L" else NUMBER
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = RUN
    return kinds


def piece_starts(codes: np.ndarray, breaks: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces start in ``codes``, code points of texts with one character at ``breaks`` after each.

    The characters are cut into chunks. Each chunk yields a map from the state
    before it to the state after it; a parallel prefix scan composes the maps,
    which gives every chunk its first state. A last pass over all chunks at
    once marks the starts.
    """
    after, starts = splitter()
    symbols = kinds[codes]
    symbols[breaks] = BREAK
    blank = symbols >= RUN
    before_text = np.append(~blank[1:], False)
    symbols[blank & before_text & (symbols != BREAK)] = GAP
    symbols[(symbols == GAP) & (codes == 0x20)] = SPACE
    quotes = np.flatnonzero(codes == 0x27)
    for endings, symbol in ((("s", "t", "m", "d"), SHORT), (("re", "ve", "ll"), LONG)):
        for ending in endings:
            fits = np.ones(len(quotes), bool)
            for at, letter in enumerate(ending, 1):
                fits &= codes[np.minimum(quotes + at, len(codes) - 1)] == ord(letter)
            symbols[quotes[fits]] = symbol

    n_chunks = -(-len(symbols) // CHUNK)
    by_chunk = np.full(n_chunks * CHUNK, BREAK, np.uint8)
    by_chunk[: len(symbols)] = symbols
    by_step = np.ascontiguousarray(by_chunk.reshape(n_chunks, CHUNK).T)
    next_state, is_start = after.ravel(), starts.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8)[:, None], (1, n_chunks))
    for step in by_step:
        maps = next_state[maps * np.uint8(9) + step]
    width = 1
    while width < n_chunks:
        # maps[:, i] covers the chunks i-width+1 to i; put those before in front.
        maps[:, width:] = np.take_along_axis(maps[:, width:], maps[:, :-width].copy(), axis=0)
        width *= 2
    state = np.append(np.uint8(FREE), maps[FREE, :-1])
    marks = np.empty_like(by_step)
    for at, step in enumerate(by_step):
        index = state * np.uint8(9) + step
        marks[at] = is_start[index]
        state = next_state[index]
    return np.flatnonzero(marks.T.ravel()[: len(symbols)])


def token_graph(tokenizer_path: str) -> dict:
    """The vocabulary as a byte trie, with each token's two parts, the ranks of merges and special strings."""
    vocabulary = read_vocabulary(tokenizer_path)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    trie: list[dict[int, int]] = [{}]
    token_at: dict[int, int] = {}
    for token, number in vocabulary["vocab"].items():
        if token not in vocabulary["special"]:
            node = 0
            for letter in token:
                if (byte := byte_of[letter]) not in trie[node]:
                    trie[node][byte] = len(trie)
                    trie.append({})
                node = trie[node][byte]
            token_at[node] = number
    return {
        "trie": trie,
        "token_at": token_at,
        "parts": {whole: (*pair, rank) for pair, (rank, whole) in vocabulary["merges"].items()},
        "ranks": {pair: rank for pair, (rank, _) in vocabulary["merges"].items()},
        "special": list(vocabulary["special"]),
    }


def token_counter(graph: dict) -> Callable[[bytes], int]:
    """A deterministic transducer from a piece to its number of tokens, compiled as it is used.

    Reading a byte changes the number of tokens of the piece so far by the
    amount that the transition is annotated with. A state holds all that later
    bytes can depend on: each place where a token could have begun that is not
    complete yet, with the token before that place and how many tokens have
    been emitted since. The last token of the piece so far is the one that may
    follow the token before it; exactly one does.
    """
    trie, token_at, parts, ranks = graph["trie"], graph["token_at"], graph["parts"], graph["ranks"]
    never = len(ranks)
    valid: dict[tuple[int, int], bool] = {}

    def edge(token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that once stood at one end of ``token``, each with the rank of the merge that consumed it."""
        found = [(token, never)]
        while token in parts:
            left_right_rank = parts[token]
            token = left_right_rank[side]
            found.append((token, left_right_rank[2]))
        return found

    def may_follow(left: int, right: int) -> bool:
        """Whether no merge joins two tokens across their border, earliest merges first and leftmost first."""
        if (left, right) not in valid:
            valid[left, right] = not any(
                (rank := ranks.get((a, b), never)) < a_ends and rank <= b_ends and rank < never
                for a, a_ends in edge(left, 1)
                for b, b_ends in edge(right, 0)
            )
        return valid[left, right]

    start = ((0, -1, 0),)
    numbers, states, moves = {start: 0}, [start], [{}]

    def compile_move(state: int, byte: int) -> tuple[int, int]:
        open_ = [(trie[node][byte], last, since) for node, last, since in states[state] if byte in trie[node]]
        token, since = next(
            (token_at[node], since)
            for node, last, since in open_
            if node in token_at and (last < 0 or may_follow(last, token_at[node]))
        )
        change = 1 - since
        after = (*[(n, last, s + change) for n, last, s in open_ if trie[n]], (0, token, 0))
        if after not in numbers:
            numbers[after] = len(states)
            states.append(after)
            moves.append({})
        moves[state][byte] = move = (numbers[after], change)
        return move

    def count(piece: bytes) -> int:
        if len(states) > MOST_STATES:
            numbers.clear()
            numbers[start] = 0
            states[:], moves[:] = [start], [{}]
            valid.clear()
        state = total = 0
        for byte in piece:
            state, change = moves[state].get(byte) or compile_move(state, byte)
            total += change
        return total

    return count


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_column: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with a long column ``into``: the number of tokens of each whole text.

    For byte-level BPE vocabularies in a tokenizer's JSON file. One transducer
    splits texts into pieces, a second one counts the tokens of each piece;
    their running total, cut at the ends of texts, gives the counts. A special
    string inside a text is one token. Null and empty texts have none. Other
    columns pass through; one already named ``into`` is replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast({"graph": token_graph(tokenizer_path), "kinds": character_kinds(), "counts": {}})

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        graph, kinds, known = (shared.value[k] for k in ("graph", "kinds", "counts"))
        # The compiled transducer stays with the worker, like the counts of pieces it has seen.
        count = shared.value.setdefault("counter", None) or token_counter(graph)
        shared.value["counter"] = count
        special = graph["special"]
        pattern = regex.compile("|".join(map(regex.escape, special))) if special else None
        for texts in batches:
            parts, owners, totals = [], [], np.zeros(len(texts), np.int64)
            for row, text in enumerate(texts.to_pylist()):
                found = pattern.split(text) if text and special and any(s in text for s in special) else [text or ""]
                parts += found
                owners += [row] * len(found)
                totals[row] = len(found) - 1
            joined = "\n".join([*parts, ""])
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            breaks = np.cumsum([len(p) + 1 for p in parts]) - 1
            if len(breaks):
                starts = piece_starts(codes, breaks, kinds)
                cuts = starts.tolist()
                pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
                if len(known) > REMEMBERED_PIECES:
                    known.clear()
                for piece in set(pieces).difference(known):
                    known[piece] = count(piece.encode())
                emitted = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
                emitted[np.searchsorted(starts, breaks)] = 0
                running = np.append(0, np.cumsum(emitted))[np.searchsorted(starts, breaks)]
                np.add.at(totals, owners, np.diff(running, prepend=0))
            yield pa.array(totals)

    return docs.withColumn(into, counts(text_column))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = with_token_counts(read_documents(spark, tables_dir).select("doc_id", "text"), path)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
