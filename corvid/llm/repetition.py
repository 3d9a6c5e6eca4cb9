"""Find stretches of a text that repeat themselves periodically, and collapse them to their first period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.texts import small_batches

# Texts are gathered until they hold this many words.
WORDS_AT_ONCE = 1 << 19
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_phrases(words: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """The texts that may hold some phrase of ``length`` words twice, by hashes of all phrases."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(len(words) - length + 1, np.uint64)
    for place in range(length):
        sums = sums * np.uint64(0xD6E8FEB86659FD93) + mixed[place : place + len(sums)]
    inside = owner[: len(sums)] == owner[length - 1 :]
    # The text is part of the key, so that only phrases within it are equal.
    keys = np.sort((sums[inside] >> np.uint64(24)) | owner[: len(sums)][inside].astype(np.uint64) << np.uint64(40))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


class Suffixes:
    """The suffix array of several texts, with what compares any two of their places.

    ``levels[k]`` numbers the phrases of ``2 ** k`` words by their order; a
    phrase cut short by the end of its text equals no other. ``rank`` is the
    inverse of the suffix array ``order``, and ``common`` the number of words
    that each suffix shares with the one before it in order.
    """

    def __init__(self, words: np.ndarray, owner: np.ndarray):
        self.ends = np.searchsorted(owner, owner, "right")
        places = np.arange(len(words))
        key = owner * (int(words.max(initial=0)) + 1) + words
        self.levels: list[np.ndarray] = []
        while True:
            order = np.argsort(key)
            new = np.diff(key[order], prepend=-1) != 0
            rank = np.empty(len(key), np.int64)
            rank[order] = np.cumsum(new) - 1
            self.levels.append(rank)
            if new.all():
                break
            ahead = places + (1 << (len(self.levels) - 1))
            inside = ahead < self.ends
            key = rank * (len(key) + 1)
            key[inside] += rank[ahead[inside]] + 1
        self.order, self.rank = order, rank
        self.common = np.zeros(len(order), np.int64)
        self.common[1:] = self.shared(order[:-1], order[1:], 1)

    def shared(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many words are equal from places ``a`` and ``b`` on (``way`` 1), or before them (``way`` -1)."""
        length = np.zeros(len(a), np.int64)
        # No phrase of the last level occurs twice, so each level adds its size once at most.
        for level, rank in reversed(list(enumerate(self.levels))):
            x, y = (a + length, b + length) if way > 0 else (a - length - (1 << level), b - length - (1 << level))
            inside = np.flatnonzero((np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(rank)))
            length[inside[rank[x[inside]] == rank[y[inside]]]] += 1 << level
        return length


def tandems(suffixes: Suffixes, chosen: np.ndarray, most: int) -> set[tuple[int, int]]:
    """Branching tandem repeats (end, period) among the chosen places: two equal neighbours that differ in the next word.

    ``chosen`` lists ranks in order. All suffixes of an interval share their
    first ``depth`` words. For those outside its largest child, the suffixes
    ``depth`` words before and behind are looked up: if one lies in the same
    interval but in another child, the two phrases stand side by side.
    """
    found: set[tuple[int, int]] = set()
    if not len(chosen):
        return found
    places = suffixes.order[chosen].tolist()
    steps = np.minimum.reduceat(suffixes.common[: chosen[-1] + 1], chosen[:-1] + 1).tolist() if len(chosen) > 1 else []
    at = dict(zip(places, range(len(places))))

    def check(depth: int, left: int, right: int, children: list[tuple[int, int]]) -> None:
        largest = max(children, key=lambda c: c[1] - c[0])
        for child in children:
            if child is largest:
                continue
            for place in places[child[0] : child[1] + 1]:
                for first, other in ((place, place + depth), (place - depth, place - depth)):
                    rank = at.get(other, -1)
                    if left <= rank <= right and not child[0] <= rank <= child[1]:
                        found.add((first + 2 * depth, depth))

    # Open intervals: depth, left end and finished children.
    stack: list[tuple[int, int, list[tuple[int, int]]]] = []
    for here, depth in enumerate([*steps, 0]):
        child = (here, here)
        while stack and stack[-1][0] > depth:
            inner, left, children = stack.pop()
            children.append(child)
            if inner <= most:
                check(inner, left, here, children)
            child = (left, here)
        if stack and stack[-1][0] == depth:
            stack[-1][2].append(child)
        else:
            stack.append((depth, child[0], [child]))
    return found


def find_runs(words: np.ndarray, owner: np.ndarray, least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least so many words and periods, in order; places count over all texts."""
    # A run repeats all but its last period one period later.
    phrase = max(1, -(-least_length * (least_periods - 1) // least_periods))
    suffixes = Suffixes(words, owner)
    longest = np.maximum(suffixes.common, np.append(suffixes.common[1:], 0))
    hit = longest >= phrase
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, suffixes.order[hit], 1)
    np.add.at(cover, suffixes.order[hit] + longest[hit], -1)
    chosen = np.flatnonzero(np.cumsum(cover)[suffixes.order] > 0)
    squares = sorted(tandems(suffixes, chosen, len(words) // least_periods), key=lambda s: s[::-1])
    if not squares:
        return []
    ends, periods = np.array(squares).T
    # Rotating a square to the left, word by word, leads to the start of its run.
    starts = ends - 2 * periods - suffixes.shared(ends - 2 * periods, ends - periods, -1)
    # Squares of several periods end where the run of one period does, and come later.
    known: dict[int, list[tuple[int, int]]] = {}
    for start, end, period in zip(starts.tolist(), ends.tolist(), periods.tolist()):
        same_end = known.setdefault(end, [])
        if not any(period % p == 0 and s <= start for s, p in same_end):
            same_end.append((start, period))
    runs = [(s, end - s, p) for end, same_end in known.items() for s, p in same_end]
    return sorted((r for r in runs if r[1] >= max(least_length, least_periods * r[2])), key=lambda r: (r[0], r[2]))


def text_runs(words: pa.ListArray, least_length: int, least_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each of several texts, given as lists of words."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(words))]
    ids = words.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = pc.list_parent_indices(words).to_numpy(zero_copy_only=False).astype(np.int64)
    phrase = max(1, -(-least_length * (least_periods - 1) // least_periods))
    texts = repeated_phrases(ids, owner, phrase)
    if not len(texts):
        return found
    kept = np.isin(owner, texts)
    ids, owner = ids[kept], owner[kept]
    begins = np.searchsorted(owner, owner, "left")
    for start, length, period in find_runs(ids, owner, least_length, least_periods):
        found[owner[start]].append((int(start - begins[start]), length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(w for w, k in zip(words, keep.tolist()) if k)


def with_runs(docs: DataFrame, text_column: str = "text", least_length: int = 24, least_periods: int = 3) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists every stretch of words (texts between ASCII white space)
    that repeats with some period, as start, length and period in words. The
    period is the smallest, the stretch holds it ``least_periods`` times or
    more and has at least ``least_length`` words, and no neighbouring word
    continues it. ``collapsed`` is the text with words joined by single
    spaces, where of each run only the first period is left.

    Whole texts are read. A null, empty or blank text has no runs and
    collapses to an empty text. Columns already named so are replaced, all
    others pass through.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words = [(text or b"").split() for text in texts.to_pylist()]
            runs: list[list[tuple[int, int, int]]] = []
            begin = size = 0
            for end, some in enumerate(words, 1):
                size += len(some)
                if size >= WORDS_AT_ONCE or end == len(words):
                    runs += text_runs(pa.array(words[begin:end], pa.list_(pa.binary())), least_length, least_periods)
                    begin, size = end, 0
            collapsed = [(collapse(w, r) if r else b" ".join(w)).decode() for w, r in zip(words, runs)]
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
            yield pa.StructArray.from_arrays([pa.array(rows, RUNS), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    others = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.withColumn("_repetition", repetition(F.col(text_column).cast("binary"))).select(*others, "_repetition.*")
