"""Encode and decode texts with a word-level BPE vocabulary through a compiled lexicon."""

from __future__ import annotations

import io
import json
import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import read_documents, small_batches
from corvid.session import shared_dir
from corvid.sources.fs import write_bytes

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"
# Separators that str.split() takes for white space although they lack the property.
NOT_SPACE = "\x1c\x1d\x1e\x1f"

# The lexicon holds words with this share of all words, so there are as many as its inverse at most. Such a
# word has the share in at least one partition, so each partition reports those only.
FREQUENT_SHARE = 2e-6
# Words that a partition counts at once; beyond, it drops those too rare to be frequent.
COUNTED_WORDS = 300_000
# Memory for words whose ids a worker remembers, and the same for parts of words; beyond, it starts anew.
REMEMBERED_BYTES = 16 << 20
# What an entry takes besides its word and ids.
ENTRY_BYTES = 200
# About so many bytes of words are merged at once.
MERGED_BYTES = 1 << 18
# Texts are split into words until they hold this many characters.
SPLIT_CHARACTERS = 1 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256))
    return [chr(b) if b in plain else chr(256 + next(others)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Tokens, merges, special tokens and split pattern of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, vocab = spec["model"], spec["model"]["vocab"]
    steps = spec["pre_tokenizer"].get("pretokenizers", [])
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    return {
        "vocab": vocab,
        "special": special,
        "suffix": model.get("end_of_word_suffix") or "",
        "pattern": next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), None),
        "merges": {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)},
    }


def merge_tables(merges: dict[tuple[int, int], tuple[int, int]]) -> dict[str, np.ndarray]:
    """The merges as arrays: sorted keys of pairs, the rank of each, and the token that each rank makes."""
    pairs = np.array(list(merges), np.int64).reshape(-1, 2)
    ranks, wholes = np.array(list(merges.values()), np.int64).reshape(-1, 2).T
    keys = pairs[:, 0] << 32 | pairs[:, 1]
    order = np.argsort(keys)
    made = np.zeros(ranks.max(initial=-1) + 1, np.int64)
    made[ranks] = wholes
    # No pair has the last key, so every search ends at a key.
    return {"keys": np.append(keys[order], -1), "ranks": np.append(ranks[order], len(made)), "made": made}


def merged(ids: np.ndarray, piece: np.ndarray, tables: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to many pieces at once: in each, always the earliest listed pair, leftmost first.

    ``piece`` numbers the piece of each id, in ascending order. Returns the
    ids left and their pieces. Every round merges one pair of each piece that
    still has any; finished pieces leave.
    """
    keys, ranks, made = tables["keys"], tables["ranks"], tables["made"]
    never = len(made)
    rank = np.full(len(ids), never)

    def rate(at: np.ndarray) -> None:
        """Set the rank of the pairs that begin at ``at``."""
        rank[at] = never
        at = at[at + 1 < len(ids)]
        at = at[piece[at] == piece[at + 1]]
        key = ids[at] << 32 | ids[at + 1]
        found = np.searchsorted(keys[:-1], key)
        rank[at] = np.where(keys[found] == key, ranks[found], never)

    rate(np.arange(len(ids)))
    done = []
    while len(ids):
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
        keep = best < never
        done.append((ids[~keep], piece[~keep]))
        hit = np.flatnonzero((rank == best) & keep)
        # Pairs in a row overlap, as in a run of one letter; every second one of them merges.
        first = np.diff(hit, prepend=-2) > 1
        order = np.arange(len(hit))
        hit = hit[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
        ids[hit] = made[rank[hit]]
        keep[hit + 1] = False
        hit = np.cumsum(keep)[hit] - 1
        ids, piece, rank = ids[keep], piece[keep], rank[keep]
        rate(np.concatenate([hit, hit[hit > 0] - 1]))
    ids, piece = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*done)) if done else (ids, piece)
    order = np.argsort(piece, kind="stable")
    return ids[order], piece[order]


class Remembered(dict):
    """Token ids of words, for a bounded amount of memory."""

    size = 0

    def learn(self, words: list[str], ids: Iterable[bytes]) -> None:
        for word, found in zip(words, ids):
            self[word] = found
            self.size += len(word) + len(found) + ENTRY_BYTES

    def make_room(self) -> None:
        if self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0


def encoding_tables(vocabulary: dict) -> dict:
    """What encoding words needs of a vocabulary, in arrays: some megabytes in each worker."""
    vocab, letters = vocabulary["vocab"], byte_characters()
    return {
        "merges": merge_tables(vocabulary["merges"]),
        "alone": np.array([vocab[c] for c in letters]),
        "last": np.array([vocab[c + vocabulary["suffix"]] for c in letters]),
        "pattern": vocabulary["pattern"].replace(r"\s", WHITE_SPACE),
        "special": {text: np.array([i], "<u4").tobytes() for text, i in vocabulary["special"].items()},
    }


def word_encoder(tables: dict) -> Callable[[list[str]], list[bytes]]:
    """A function from words (texts without white space) to the token ids of each as little-endian 32-bit integers."""
    import regex

    alone, last, special = tables["alone"], tables["last"], tables["special"]
    pieces = regex.compile(tables["pattern"]).findall
    specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else lambda w: [w]
    known = Remembered()

    def learn(new: list[bytes]) -> Iterator[bytes]:
        """The ids of pieces given as UTF-8."""
        data = np.frombuffer(b"".join(new), np.uint8)
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        ends = np.cumsum(lengths) - 1
        ids = alone[data]
        ids[ends] = last[data[ends]]
        ids, piece = merged(ids, np.repeat(np.arange(len(new)), lengths), tables["merges"])
        raw = ids.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(piece, np.arange(len(new) + 1))).tolist()
        return (raw[a:b] for a, b in zip(cuts, cuts[1:]))

    def parts(word: str) -> list[str | bytes]:
        """The pieces of a word; special tokens as their ids."""
        out: list[str | bytes] = []
        for part in specials(word):
            if part in special:
                out.append(special[part])
            elif part:
                # Character by character, sigma has one lower case, at the end of a word too.
                out += pieces(part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def encode(words: list[str]) -> list[bytes]:
        split = [parts(word) for word in words]
        known.make_room()
        new = [p for p in set().union(*split).difference(known) if isinstance(p, str)]
        begin = size = 0
        raw = [p.encode() for p in new]
        for end, piece in enumerate(raw, 1):
            size += len(piece)
            if size >= MERGED_BYTES or end == len(raw):
                known.learn(new[begin:end], learn(raw[begin:end]))
                begin, size = end, 0
        return [b"".join([known[p] if isinstance(p, str) else p for p in found]) for found in split]

    return encode


def split_words(text: str | None) -> list[str]:
    """The parts of ``text`` between white space; none for null."""
    if not text:
        return []
    if any(c in text for c in NOT_SPACE):
        import regex

        return [w for w in regex.split(f"[{WHITE_SPACE}]+", text) if w]
    return text.split()


def frequent_words(texts: DataFrame) -> list[str]:
    """The words of a one-column frame of texts that make up ``FREQUENT_SHARE`` of all words each.

    Each partition counts its words and reports those that are frequent in
    it, so neither a worker nor the shuffle holds the whole vocabulary.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = split_words(text)
                total += len(words)
                seen.update(words)
            if len(seen) > COUNTED_WORDS:
                seen = Counter({w: n for w, n in seen.items() if n > 1 and n >= total * FREQUENT_SHARE})
        rows = [(w, n) for w, n in seen.items() if n > 1 and n >= total * FREQUENT_SHARE]
        # The empty word stands for all words.
        words, numbers = zip(*rows, ("", total))
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    found = texts.mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = found.filter("word = ''").first()
    least = total["n"] * FREQUENT_SHARE if total else 0
    return [row["word"] for row in found.filter((F.col("word") != "") & (F.col("n") >= least)).collect()]


def compile_lexicon(entries: dict[bytes, bytes]) -> np.ndarray:
    """A minimal acyclic transducer from words to token ids, as one flat array.

    Words are added in sorted order. Once no later word can change a state, it
    is replaced by an earlier state with the same future, so common endings
    are stored once. Each transition outputs the number of words that sort
    before those it leads to; the outputs along a word add up to its rank,
    which finds its ids.

    The array holds five lengths, then: transition keys (state * 256 + byte,
    sorted), their targets, their outputs, whether each state ends a word,
    where each word's ids start, and all ids.
    """
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[list] = [[False, []]]  # per byte of the last word: whether a word ends here, transitions

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in states:
            states[key] = len(sizes)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return states[key]

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            target = freeze(path.pop())
            path[-1][1].append((word[len(path) - 1], target))

    last = b""
    for word in sorted(entries):
        shared = len(os.path.commonprefix([last, word]))
        close(shared, last)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(0, last)
    root = freeze(path[0])

    edges = []
    for (ends, transitions), state in states.items():
        before = int(ends)
        for byte, target in transitions:
            # The root becomes state 0.
            edges.append(((root - state) * 256 + byte, root - target, before))
            before += sizes[target]
    edges.sort()
    final = np.zeros(len(states), np.int64)
    final[[root - state for (ends, _), state in states.items() if ends]] = 1
    ids = [np.frombuffer(entries[word], "<u4") for word in sorted(entries)]
    starts = np.cumsum([0, *map(len, ids)])
    parts = [*np.array(edges, np.int64).reshape(-1, 3).T, final, starts, np.concatenate([*ids, np.zeros(0, "<u4")])]
    lengths = [len(edges), len(final), len(starts), len(parts[-1])]
    return np.concatenate([np.array([len(lengths), *lengths]), *parts]).astype(np.int64)


def lexicon_lookup(lexicon: np.ndarray) -> Callable[[list[bytes]], list[bytes | None]]:
    """A function that runs many words through a compiled lexicon at once; None for words outside it."""
    n_edges, n_states, n_starts, n_ids = lexicon[1:5].tolist()
    cuts = np.cumsum([5, n_edges, n_edges, n_edges, n_states, n_starts, n_ids])
    keys, targets, outputs, final, starts, ids = (lexicon[a:b] for a, b in zip(cuts, cuts[1:]))

    def lookup(words: list[bytes]) -> list[bytes | None]:
        text = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = np.cumsum(lengths) - lengths
        state, rank = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive, at = np.arange(len(words)), 0
        ended = []
        while len(alive):
            done = lengths[alive] == at
            ended.append(alive[done])
            alive = alive[~done]
            if not len(alive) or not n_edges:
                break
            key = state[alive] * 256 + text[offsets[alive] + at]
            edge = np.minimum(np.searchsorted(keys, key), n_edges - 1)
            found = keys[edge] == key
            alive, edge = alive[found], edge[found]
            state[alive] = targets[edge]
            rank[alive] += outputs[edge]
            at += 1
        out: list[bytes | None] = [None] * len(words)
        whole = np.concatenate([*ended, np.zeros(0, np.int64)])
        for word in whole[final[state[whole]] == 1].tolist():
            out[word] = ids[starts[rank[word]] : starts[rank[word] + 1]].astype("<u4").tobytes()
        return out

    return lookup


def encode(docs: DataFrame, tokenizer_path: str, text_column: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with a binary column ``into``: the token ids of each text as little-endian unsigned 32-bit integers.

    The frequent words of the texts are compiled, with their ids, into a
    minimal acyclic transducer. It is written to the shared folder, fetched
    once per executor and memory-mapped by its workers. Words outside it go
    through the vocabulary's merges, so results never depend on the lexicon.

    Made for vocabularies with a split pattern, lower case and an end-of-word
    suffix; special strings inside a text give their special token. A null or
    empty text has no ids. Other columns pass through; one already named
    ``into`` is replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = shared_dir(spark)
    tables = encoding_tables(read_vocabulary(tokenizer_path))
    words = frequent_words(docs.select(text_column))
    file = io.BytesIO()
    np.save(file, compile_lexicon(dict(zip([w.encode() for w in words], word_encoder(tables)(words)))))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    write_bytes(spark, path := f"{folder}/{name}", file.getvalue())
    spark.sparkContext.addFile(path)
    # The words that a worker remembers live beside the tables, for its later tasks.
    shared = spark.sparkContext.broadcast({"tables": tables, "known": Remembered()})

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value["known"]
        lookup = lexicon_lookup(np.load(SparkFiles.get(name), mmap_mode="r"))
        merge = word_encoder(shared.value["tables"])

        def encoded(texts: list[str | None]) -> Iterator[bytes]:
            split = [split_words(t) for t in texts]
            known.make_room()
            new = list(set().union(*split).difference(known))
            found = lookup([w.encode() for w in new])
            rest = iter(merge([w for w, i in zip(new, found) if i is None]))
            known.learn(new, [next(rest) if i is None else i for i in found])
            return (b"".join(map(known.__getitem__, words)) for words in split)

        for batch in batches:
            out: list[bytes] = []
            some: list[str | None] = []
            size = 0
            for text in batch:
                some.append(text.as_py())
                size += len(some[-1] or "")
                if size >= SPLIT_CHARACTERS:
                    out += encoded(some)
                    some, size = [], 0
            yield pa.array([*out, *encoded(some)], pa.binary())

    return docs.withColumn(into, ids(text_column))


def token_strings(tokenizer_path: str) -> list[str]:
    """The string of every token id."""
    vocabulary = read_vocabulary(tokenizer_path)
    by_id = {i: t for t, i in [*vocabulary["vocab"].items(), *vocabulary["special"].items()]}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def decode(docs: DataFrame, tokenizer_path: str, ids_column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with a string column ``into``: the token strings of packed ids, separated by spaces.

    This is the text of a vocabulary without a decoder: ends of words stay
    marked, and special tokens stay. Null ids decode to an empty text.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(token_strings(tokenizer_path))

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        string = shared.value.__getitem__
        for ids in batches:
            yield pa.array([" ".join(map(string, unpack(raw))) for raw in ids.to_pylist()], pa.string())

    return docs.withColumn(into, text(ids_column))


def unpack(ids: bytes | None) -> Iterable[int]:
    """The integers of one packed value."""
    return np.frombuffer(ids or b"", "<u4").tolist()


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of the ids and of the decoded text.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = decode(encode(read_documents(spark, tables_dir).select("doc_id", "text"), path), path)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
