"""Corpus operators against brute force and the tokenizer library, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corvid.llm import bpe, decontamination, language, language_model, personal_data, quality, sharding, simhash, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n long, m string, id string"
VOCABULARY = "the quick brown fox jumps over a lazy dog while seven green birds sing about rain and old stone walls".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


# Made-up texts, nulls, repeats and odd characters; the last columns have names that operators use themselves.
TEXTS = [
    None, "", " \n\t", "word", "x" * 3000, prose(1, 60), prose(1, 60), prose(2, 3000), "It's 12  o'clock!!\n\n we'll\x1c see ",
    "ΑΣ Σ İ ²½ é é 　wide line", "a <|endoftext|>b<|endoftext|>", "'s 've  \t x y", "1" * 50 + " " + "-" * 40, "ção " * 30,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "web", 1, "m", "id") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None)], SCHEMA)


def tokenizer(name: str):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, tokenizers.Tokenizer.from_file(path)


def test_encoding_and_decoding_match_the_library(docs):
    path, library = tokenizer("word_bpe_49k.json")
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert list(bpe.unpack(row["token_ids"])) == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_counts_match_the_library(docs):
    path, library = tokenizer("byte_bpe_50k.json")
    for row in token_counts.with_token_counts(docs, path).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids), row["text"]


def test_lexicon_knows_its_words_only():
    words = {w.encode(): w.encode().ljust(8, b"\0") for w in ["tap", "taps", "top", "tops", "", "über"]}
    lookup = bpe.lexicon_lookup(bpe.compile_lexicon(words))
    assert lookup([*words, b"ta", b"tapsx", b"zz"]) == [*words.values(), None, None, None]


def test_covering_masks_hide_every_small_difference():
    rng = random.Random(3)
    masks = simhash.covering_masks(4)
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not difference & m for m in masks)


def test_groups_chain_over_close_fingerprints(docs):
    rows = simhash.near_duplicate_groups(docs).filter("doc_id is not null").collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    lowest = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == lowest
    assert lowest[6] == 5 and lowest[1] == 0


def test_a_full_bucket_is_split_without_losing_links(spark):
    # Fingerprints that all meet in one bucket: they differ only in bits that the first mask hides.
    mask, rng = simhash.covering_masks(2)[0], np.random.default_rng(5)
    free = [bit for bit in range(64) if not mask >> bit & 1][:20]
    picks = rng.integers(0, 2, (1500, len(free)))
    prints = np.unique((picks.astype(np.uint64) << np.array(free, np.uint64)).sum(axis=1, dtype=np.uint64))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    lowest = np.arange(len(prints))
    while (lower := np.where(near, lowest, len(prints)).min(axis=1)).tolist() != lowest.tolist():
        lowest = lower
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints.view(np.int64).tolist())], "print long, first_id long")
    for bucket_rows in (100, 10_000):
        label = {i: i for i in range(len(prints))}
        links = [(r["a"], r["b"]) for r in simhash.fingerprint_links(rows, 2, bucket_rows).collect()]
        assert all(near[a, b] for a, b in links)
        for _ in label:
            before = dict(label)
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
            if label == before:
                break
        assert list(label.values()) == lowest.tolist()


def test_shards_are_contiguous_and_even(docs):
    rows = sharding.byte_balanced_shards(docs, 3).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert len(rows) == len(TEXTS) + 1
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for shard in {r["shard"] for r in rows}:
        assert [r["slot"] for r in rows if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in rows)))


def edit_distance_inside(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(7)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (9, 25))
        assert decontamination.best_end(item, text)[0] == edit_distance_inside(item, text)


def test_edited_items_are_found_and_others_not(spark):
    item = prose(9, 30)
    edited = item.replace("e", "E", 3)[:40] + "#" + item[42:]
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, "x"), (9, prose(10, 30))], "item_id long, text string")
    texts = spark.createDataFrame([(1, prose(11, 50) + "\n" + edited + " end"), (2, prose(12, 90)), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["matches"] for r in decontamination.with_benchmark_matches(texts, benchmark).collect()}
    assert [m["item_id"] for m in found[1]] == [7] and 1 <= found[1][0]["edits"] <= 2
    assert found[2] == found[3] == []


def test_personal_data_and_contexts(spark):
    # Invented addresses and credentials.
    keys = [f"token = \"{random.Random(i).getrandbits(100) | 1 << 99:025x}\"" for i in range(8)]
    texts = ["Mail a.b@x.example.com, 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111, +1 (555) 010-9999.", 'the token = "ab123-77" is short', "room ab123-77 is free", None, *keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.with_personal_data(docs, personal_data.learn_patterns(docs))
    spans = {r["doc_id"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["spans"]] for r in found.collect()}
    assert spans[0] == [("email", "a.b@x.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert spans[1] == [("id", "ab123-77")] and spans[2] == spans[3] == []
    assert {r["doc_id"]: r["text"] for r in personal_data.redacted(found).collect()}[1] == 'the token = "[ID]" is short'


def test_contexts_are_followed_to_the_end(spark):
    # Invented identifiers. Each context passes once the one before it vouches for two of its strings.
    known = [f"{random.Random(i).getrandbits(100) | 1 << 99:025x}" for i in range(11)]
    words = ["alpha", "bravo", "delta", "gamma", "kappa", "omega"]
    links = [[], *[[f"u{k}a-4711", f"u{k}b-4711"] for k in range(len(words))]]
    texts = [f"{word} {s}" for k, word in enumerate(words) for s in [*known, *links[k], *links[k + 1]]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = personal_data.learn_patterns(docs)
    assert {r["pattern"] for r in patterns.collect()} == {f"{word} " for word in words}
    found = personal_data.with_personal_data(docs, patterns).filter("size(spans) <> 1 or spans[0].kind <> 'id'")
    assert found.count() == 0


def test_rare_contexts_count_in_large_tables(spark):
    # Invented identifiers among 700,000 room numbers.
    rooms = spark.range(1000).select(F.expr("array_join(transform(sequence(1, 700), n -> concat('room ', 1000000 + id * 700 + n)), ' ')").alias("text"))
    keys = spark.createDataFrame([(f"token {random.Random(i).getrandbits(100) | 1 << 99:025x}",) for i in range(6)], "text string")
    assert [r["pattern"] for r in personal_data.learn_patterns(rooms.union(keys)).collect()] == ["token "]


def test_toxic_terms_are_learned_and_misspellings_caught(spark):
    # "zorkface" stands for an insult.
    rows = [(prose(i, 40) + (" you zorkface go" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [(1, "what a zorkface"), (2, prose(500, 40)), (3, None), (4, "")]
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.3 > max(scores[2], scores[3], scores[4])
    assert toxicity.lexicon_automaton(["zorkface$"])("zorkfcae") == ("zorkface$", 1)
    assert toxicity.lexicon_automaton(["zorkface$"])("zorcface") == ("zorkface$", 1)


def test_disguised_and_short_terms_are_caught(spark):
    # "zorky" and "blimpet" stand for insults; the misspelled forms are made up too.
    rows = [(prose(i, 40) + (f" you {('zorky', 'blimpet')[i % 8 // 4]} go" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [f"what a {w}" for w in ("zorky", "zoorky", "zroky", "z0rky!", "bl*mpet", "(blimp3t)", "window", "zone", "4*5")]
    scored = toxicity.with_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    assert [r["toxicity"] > 0.3 for r in scored.collect()] == [True] * 6 + [False] * 3


def test_languages(spark):
    rows = [(prose(i, 30), "en") for i in range(20)] + [("der schnelle braune fuchs springt über den faulen hund", "de")] * 20
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    texts = [(1, "the foxes jumped"), (2, "die hunde springen"), (3, None), (4, "123 !!"), (5, "½ ² Ⅳ")]
    found = language.with_language(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["language"]["label"] for r in found} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_parts_of_text_are_scored_together():
    terms = [{"ab": 0}, {}, {"_x": 1, "xy": 2}, {}, {}, {}]
    model = {"labels": ["de", "en"], "terms": terms, "scores": np.array([[-1.0, -2.0], [-3.0, -5.0], [-5.0, -9.0]])}
    scored = language.part_scorer(model)(["12", "Ab,xy", "q", "ab"])
    assert scored.tolist() == [[0, 0, 0], [-5, -9, 2], [0, 0, 1], [-1, -2, 1]]
    assert language.part_scorer(model)([]).shape == (0, 3)


def test_quality_thresholds_catch_symbols(spark):
    texts = [prose(i, 40) for i in range(150)] + [prose(999, 40).replace(" ", "### "), None, "short"]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rejected = {r["doc_id"] for r in quality.with_quality(docs).collect() if not r["quality"]["kept"]}
    assert rejected == {150, 151, 152}


def test_quality_thresholds_follow_the_group(spark):
    # Made-up texts: clean ones, then one with few symbols, one of doubled words and one of long words.
    doubled = " ".join(w for w in VOCABULARY[:12] for _ in "ab")
    texts = [prose(i, 40) for i in range(150)] + [prose(999, 34).replace(" ", " | ", 5), doubled, " ".join(a + b for a, b in zip(VOCABULARY, VOCABULARY[1:]))]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rejected = {r["doc_id"] for r in quality.with_quality(docs).collect() if not r["quality"]["kept"]}
    assert rejected == {150, 151, 152}


def test_quality_thresholds_differ_between_sources(spark):
    # Made-up texts: one source writes with up to a sign in every fourth word, the other without any.
    signs = [prose(i, 40).replace(" ", " #", i % 11) for i in range(300)]
    plain = [prose(1000 + i, 40) for i in range(900)]
    same = prose(5000, 40).replace(" ", " #", 8)
    rows = [(i, t, "en", "notes") for i, t in enumerate([same, *signs])] + [(2000 + i, t, "en", "news") for i, t in enumerate([same, *plain])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality.with_quality(docs).filter("not quality.base_failed and not quality.kept")
    assert [r["doc_id"] for r in judged.collect()] == [2000]


def test_quality_measures_match_a_plain_count():
    for text in [*TEXTS, prose(3, 12) + "\n" + prose(3, 12) + "\n\n a a", "über über ## x|y\x0bz", "x y " * 250_000]:
        words = re.split("[\x20\x09-\x0d]+", (text or "").strip("\x20\x09\x0a\x0b\x0c\x0d"))
        words = [w for w in words if w]
        lines = [line for line in (text or "").split("\n") if line.strip("\x20\x09\x0a\x0b\x0c\x0d")]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert quality.measure(None if text is None else text.encode()) == (
            len(words),
            sum(map(len, words)),
            max(map(len, words), default=0),
            len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines),
            sum(line in lines[:i] for i, line in enumerate(lines)),
            len(repeated),
            sum(a == b for a, b in zip(words, words[1:])),
        )


def test_token_probabilities(docs):
    rows = language_model.score_texts(docs.withColumn("training", F.expr("doc_id <> 5 and doc_id is not null")), "training").collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(TEXTS) + 1 and by_id[0]["n_tokens"] == by_id[1]["n_tokens"] == 1
    assert by_id[5]["score"] == pytest.approx(by_id[6]["score"])

    def tokens(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b"\n"]

    seen = Counter(t for i, text in enumerate(TEXTS) if i != 5 for t in tokens(text))
    for i, text in enumerate(TEXTS):
        own, r = tokens(text), by_id[i]
        base = sum(math.log10((seen[t] + 1) / (seen.total() + len(seen) + 1)) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in seen for t in own), seen.total())
        assert r["base_score"] == pytest.approx(base)
        assert r["bits_per_byte"] * sum(len(t) + (t != b"\n") for t in own) == pytest.approx(-r["score"] / math.log10(2))


def test_repeated_ids_keep_their_own_scores(spark):
    docs = spark.createDataFrame([(1, "one two", True), (1, "one two three", True), (None, None, True), (None, "x", True)], "doc_id long, text string, training boolean")
    rows = language_model.score_texts(docs, "training").collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 1), (0, 2), (1, 3), (1, 4)]


def test_counts_of_many_shares_do_not_overflow():
    packed = np.array([(2**31 + 5) << 32 | (2**32 - 1)], np.uint64)
    sums = language_model.merged_counts(packed, None)
    for _ in range(3):
        sums = language_model.merged_counts(packed, sums)
    assert sums.tolist() == [[4 * (2**32 - 1)], [4 * (2**31 + 5)]]


def test_probabilities_of_a_code_add_up():
    # With a made-up code of three tokens, the bits of all symbols of each kind make a whole tree.
    code = language_model.Code.of({b"a ": 5, b"b ": 2, b"\n": 1}, 1)
    assert sum(0.5 ** code.lengths[:4]) == sum(0.5 ** code.lengths[4:]) == 1
    assert code.lengths[0] == code.lengths[:4].min()


def test_tokens_of_a_batch():
    # Made-up bytes, some of them no valid UTF-8.
    texts = [None, b"", b" \n", b"One  two\x0bONE\n\xff\xc3\x89a ", b"\x1cx\x00 \xc2\xa0 two"]
    tokens = language_model.Tokens.of(pa.array(texts, pa.binary()))
    found = [tokens.distinct[n].as_py() for n in tokens.numbers]
    assert found == [t for text in texts for t in [*(text or b"").lower().split(), b""]]
    assert tokens.sizes.tolist() == [len((text or b"").split()) + 1 for text in texts]
    assert len(tokens.distinct) == len(set(found))
    letters, begins = tokens.spelled(tokens.numbers[3:5])
    assert (letters.tobytes(), begins.tolist()) == (b"one two ", [0, 4, 8])


def test_pieces_of_a_step_do_not_change_the_model(monkeypatch):
    texts = pa.array([b"one two three two one", b"two three unheard", None] * 5, pa.binary())
    code = language_model.Code.of({b"": 15, b"one": 10, b"three": 10, b"two": 15}, 5)
    learners = []
    for piece in (2048, 3):
        monkeypatch.setattr(language_model, "PIECE", piece)
        learners.append(language_model.Learner(code, 16))
        learners[-1].learn(texts)
    assert (learners[0].tables == learners[1].tables).all() and learners[0].tables.any()
    assert learners[0].weights == pytest.approx(learners[1].weights)


def test_word_order_and_frequency_change_the_score(spark):
    # Made-up sentences.
    line = "seven green birds sing about old stone walls"
    texts = [line] * 40 + [line, " ".join(reversed(line.split()))]
    docs = spark.createDataFrame([(i, t, i < 40) for i, t in enumerate(texts)], "doc_id long, text string, training boolean")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, "training").collect()}
    assert scores[40] > scores[41] + 3
    assert language_model.slot_bits_for(10**8, 23) > language_model.slot_bits_for(10**7, 23)


def test_empty_tables(docs):
    none = docs.filter("false")
    assert simhash.near_duplicate_groups(none).count() == sharding.byte_balanced_shards(none, 4).count() == 0
    assert quality.with_quality(none).count() == personal_data.learn_patterns(none).count() == 0
    assert language_model.score_texts(none.withColumn("training", F.lit(True)), "training").count() == 0
