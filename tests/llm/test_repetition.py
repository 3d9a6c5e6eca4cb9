"""Periodic runs against a plain search, on made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa

from corvid.llm import repetition


def plain_runs(words: list[str], least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Every run, by comparing all words with those one period later, for each period in turn."""
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_length, least_periods * period):
                if not any(period % p == 0 and s <= start and s + n >= start + length for s, n, p in found):
                    found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng: random.Random) -> list[str]:
    """Few different words, often with a periodic part."""
    words = [str(rng.randrange(rng.choice([1, 2, 3, 9]))) for _ in range(rng.randrange(70))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randrange(2, 11)
        words = [*words[:start], *[words[start + i % period] for i in range(len(words) - start)], *words[:5]]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for least in [(24, 3), (6, 3), (4, 2), (10, 4)] * 100:
        texts = [made_up(rng) for _ in range(4)]
        found = repetition.text_runs(pa.array([[w.encode() for w in t] for t in texts], pa.list_(pa.binary())), *least)
        assert found == [plain_runs(t, *least) for t in texts]


def test_texts_collapse_to_the_first_period(spark):
    long = "unique" + " ".join(map(str, range(200_000)))
    texts = [None, "", " \n ", "a b c  " * 9 + "end", "no run\there", ("x\ny " * 100_000 + long), "é " * 30]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, runs int")
    rows = sorted(repetition.with_runs(docs).collect(), key=lambda r: r["id"])
    assert [r["collapsed"] for r in rows] == ["", "", "", "a b c end", "no run here", "x y " + long, "é"]
    assert [[tuple(run) for run in r["runs"]] for r in rows] == [[], [], [], [(0, 27, 3)], [], [(0, 200_000, 2)], [(0, 30, 1)]]
    assert repetition.with_runs(docs.filter("false")).count() == 0
