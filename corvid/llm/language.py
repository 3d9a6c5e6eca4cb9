"""Tell the language of texts from known words, and from character n-grams for unknown ones."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import about, in_fold, read_documents, small_batches

# Documents of each language that the model is fitted on.
SAMPLE_DOCS = 1_000
# Words and n-grams of each language and length that the model keeps at most.
KEPT_TERMS = 200_000
LONGEST = 5
REMEMBERED_WORDS = 300_000
# Unknown words are scored so many parts of text at a time, which bounds the n-grams held at once.
PARTS_AT_ONCE = 20_000

letters_of = regex.compile(r"\p{L}+").findall


def terms(word: str) -> Iterator[tuple[int, str]]:
    """A word as (0, word), then its character n-grams with their length; ``_`` marks the word's ends."""
    yield 0, word
    marked = f"_{word}_"
    for length in range(1, LONGEST + 1):
        for at in range(len(marked) - length + 1):
            yield length, marked[at : at + length]


def fit(labelled: DataFrame, text_column: str, label_column: str) -> dict:
    """Log frequencies of words and n-grams by label.

    ``labels``, ``terms``, which has a dict from term to row number for each
    length, and ``scores``, the matrix of those rows with a column per label.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter[str]] = defaultdict(Counter)
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words[label].update(letters_of((text or "").lower()))
        for label, seen in words.items():
            found: Counter[tuple[int, str]] = Counter()
            for word, n in seen.items():
                for term in terms(word):
                    found[term] += n
            lengths, grams = zip(*found) if found else ((), ())
            columns = [pa.array([label] * len(found), pa.string()), pa.array(lengths, pa.int32()), pa.array(grams, pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "length", "term", "n"])

    rows = labelled.select(text_column, label_column).mapInArrow(counts, "label string, length int, term string, n long")
    summed = rows.groupBy("label", "length", "term").agg(F.sum("n").alias("n"))
    # Terms that make up this share of their group's occurrences are as many as its inverse at most.
    groups = summed.groupBy("label", "length").agg(F.sum("n").alias("total"), F.count("*").alias("types"))
    kept = summed.join(F.broadcast(groups), ["label", "length"]).filter(f"n > 1 and n * {KEPT_TERMS} >= total").collect()
    labels = sorted({row["label"] for row in kept})
    column = {label: i for i, label in enumerate(labels)}
    unseen = np.full((LONGEST + 1, len(labels)), -20.0)
    numbers: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    lengths: list[int] = []
    for row in kept:
        unseen[row["length"], column[row["label"]]] = np.log(0.5 / (row["total"] + row["types"]))
        if row["term"] not in numbers[row["length"]]:
            numbers[row["length"]][row["term"]] = len(lengths)
            lengths.append(row["length"])
    scores = unseen[np.array(lengths, np.int64)]
    for row in kept:
        scores[numbers[row["length"]][row["term"]], column[row["label"]]] = np.log((row["n"] + 0.5) / (row["total"] + row["types"]))
    return {"labels": labels, "terms": numbers, "scores": scores}


def known_terms(model: dict) -> Callable[[str], Collection[int]]:
    """A function from a lower-case word to the rows of the model that score it by their mean.

    A known word has its own row. Others have those of their longest n-grams
    of which the model knows any.
    """
    words, *grams = model["terms"]
    longest_first = [(length, grams[length - 1].get) for length in range(LONGEST, 0, -1)]

    def rows(word: str) -> Collection[int]:
        if word in words:
            return (words[word],)
        marked = f"_{word}_"
        for length, row_of in longest_first:
            found = {row_of(marked[at : at + length]) for at in range(len(marked) - length + 1)}
            found.discard(None)
            if found:
                return found
        return ()

    return rows


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Column sums of consecutive groups of rows; a group may be empty."""
    total = np.zeros((len(sizes), values.shape[1]))
    filled = sizes > 0
    if filled.any():
        total[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled])
    return total


def part_scorer(model: dict) -> Callable[[list[str]], np.ndarray]:
    """A function from parts of text to a row each: the summed scores of its words for each label, and their number."""
    rows_of = known_terms(model)

    def score(parts: list[str]) -> np.ndarray:
        words = [letters_of(part.lower()) for part in parts]
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        rows = [rows_of(word) for own in words for word in own]
        n_rows = np.fromiter(map(len, rows), np.int64, len(rows))
        found = np.fromiter(chain.from_iterable(rows), np.int64, n_rows.sum())
        means = sums(model["scores"][found], n_rows) / np.maximum(n_rows, 1)[:, None]
        return np.column_stack([sums(means, n_words), n_words])

    return score


def with_language(docs: DataFrame, model: dict, text_column: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``label`` and ``score``, its posterior probability from 0 to 1.

    The words of a whole text add up. Null texts and texts without letters get
    ``und`` and 0, as do all texts if the model has no label; equal scores give
    the first label in alphabetical order. Other columns pass through; one
    already named ``into`` is replaced.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast({"model": model, "rows": {}, "table": np.zeros((0, len(model["labels"]) + 1))})

    @F.arrow_udf("label string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = shared.value
        labels, rows = state["model"]["labels"], state["rows"]
        score = part_scorer(state["model"])
        for texts in batches:
            # Parts between white space are remembered with their punctuation, as they repeat as such.
            split = [t.split() if t else [] for t in texts.to_pylist()]
            if len(rows) > REMEMBERED_WORDS:
                rows.clear()
                state["table"] = state["table"][:0]
            new = list(set().union(*split).difference(rows))
            rows.update(zip(new, count(len(rows))))
            pieces = (new[at : at + PARTS_AT_ONCE] for at in range(0, len(new), PARTS_AT_ONCE))
            table = state["table"] = np.concatenate([state["table"], *map(score, pieces)])
            found, sure = [], []
            for parts in split:
                total = table[np.fromiter(map(rows.__getitem__, parts), np.int64, len(parts))].sum(axis=0)
                if not labels or total[-1] == 0:
                    found.append("und")
                    sure.append(0.0)
                else:
                    best = int(np.argmax(total[:-1]))
                    found.append(labels[best])
                    sure.append(float(1 / np.exp(total[:-1] - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sure, pa.float64())], ["label", "score"])

    return docs.withColumn(into, predict(text_column))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model that has not seen the held-out third of them."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 3, 1)
    labelled = about(docs.filter(~held_out & F.col("lang").isNotNull()), SAMPLE_DOCS, "doc_id", per="lang")
    named = with_language(docs.select("doc_id", "text"), fit(labelled, "text", "lang"))
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.label").alias("lang_pred"), "language.score")
