"""Score texts for toxicity by a learned lexicon that tolerates misspellings, and by the context of its terms."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.texts import about, in_fold, read_documents, small_batches

# Labelled documents that the lexicon and the weights are learned from.
SAMPLE_DOCS = 20_000
# A term is in this share of toxic documents at least, so it is one of a few thousand at most.
LEAST_SHARE = 0.02
# A term is this many times as frequent in toxic documents as in others.
LEAST_RATIO = 20
SHORTEST, LONGEST = 3, 14
# Terms of so many letters may be misspelled by one edit, and by two.
ONE_EDIT, TWO_EDITS = 4, 8
# The term's own weight counts as this many documents with a misspelled form.
INHERITED = 0.25
# A misspelled form counts with at least this share of its term's weight.
LEAST_TRUST = 0.3
# Words before and after a term that tell how it is used.
CONTEXT = 4
END = "$"
EXACT = "~0"
REMEMBERED_WORDS = 300_000

letters_of = re.compile(r"[^\W\d_]+").findall
QUOTES = frozenset("\"'`«»‘’‚“”„‹›")
AROUND_WORDS = "".join(QUOTES) + ".,;:!?()[]{}<>-–—…_|/#" + END


def edits_allowed(length: int) -> int:
    return (length >= ONE_EDIT) + (length >= TWO_EDITS)


def lexicon_automaton(terms: list[str]) -> Callable[[str], tuple[str, int] | None]:
    """A function from a word to the term it matches and the edits (0 to 2), or None.

    Terms that end in ``$`` match whole words, others match beginnings. The
    trie of the terms and their Levenshtein automata are walked together: a
    state is a set of trie nodes with the edits spent to reach them, and the
    letter that is due where two letters are swapped, which is one edit. States
    are built when a word first needs them, and nearly all words leave the
    automaton after a few letters.
    """
    trie: list[dict[str, int]] = [{}]
    term_at: dict[int, str] = {}
    longest = [0]
    for term in terms:
        node = 0
        for letter in term:
            longest[node] = max(longest[node], len(term.rstrip(END)))
            if letter not in trie[node]:
                trie[node][letter] = len(trie)
                trie.append({})
                longest.append(0)
            node = trie[node][letter]
        term_at[node] = term
        longest[node] = max(longest[node], len(term.rstrip(END)))

    budget = [edits_allowed(n) for n in longest]

    def closed(reached: dict[tuple[int, str], int]) -> frozenset:
        """With letters of terms that the word leaves out."""
        todo = [node for node, due in reached if not due]
        while todo:
            node = todo.pop()
            edits = reached[node, ""] + 1
            for letter, child in trie[node].items():
                if letter != END and edits <= budget[child] and edits < reached.get((child, ""), 3):
                    reached[child, ""] = edits
                    todo.append(child)
        return frozenset(reached.items())

    def step(state: frozenset, letter: str) -> frozenset:
        reached: dict[tuple[int, str], int] = {}

        def reach(node: int, edits: int, due: str = "") -> None:
            if edits <= budget[node] and edits < reached.get((node, due), 3):
                reached[node, due] = edits

        for (node, due), edits in state:
            if due:
                if letter == due:
                    reach(node, edits)
                continue
            if letter in trie[node]:
                reach(trie[node][letter], edits)
            if letter != END and edits < budget[node]:
                reach(node, edits + 1)
                for other, child in trie[node].items():
                    if other not in (END, letter):
                        reach(child, edits + 1)
                        if letter in trie[child]:
                            reach(trie[child][letter], edits + 1, other)
        return closed(reached)

    def found(state: frozenset) -> tuple[int, str] | None:
        hits = [(e, term_at[n]) for (n, due), e in state if not due and n in term_at and e <= edits_allowed(len(term_at[n].rstrip(END)))]
        return min(hits, default=None)

    first = closed({(0, ""): 0})
    moves: dict[frozenset, dict[str, frozenset]] = {}

    def match(word: str) -> tuple[str, int] | None:
        state, best = first, None
        for letter in word + END:
            known = moves.setdefault(state, {})
            if letter not in known:
                known[letter] = step(state, letter)
            state = known[letter]
            if not state:
                break
            hit = found(state)
            if hit and (best is None or hit[0] < best[0]):
                best = hit
        return (best[1], best[0]) if best else None

    return match


def text_matcher(terms: list[str], known: dict[str, str | None]) -> Callable[[str | None], list[tuple[str, list[str]]]]:
    """A function from a text to its hits: each the term with its edits, and the hit's context.

    A star after the edits tells that digits or signs stand inside the word.

    The context holds the words around the hit, and a mark that tells whether
    quotation marks stand on both sides of it.
    """
    match = lexicon_automaton(terms)

    def look_up(part: str) -> str | None:
        words = letters_of(part.lower())
        whole = part.lower().strip(AROUND_WORDS)
        hits = [(hit[1], hit[0], "") for word in words if (hit := match(word))]
        if len(words) > 1 or words and words[0] != whole:
            hits += [(hit[1], hit[0], "*") for hit in [match(whole)] if hit and hit[1]]
        return "{1}~{0}{2}".format(*min(hits)) if hits else None

    def hits_of(text: str | None) -> list[tuple[str, list[str]]]:
        parts = text.split() if text else []
        for part in set(parts).difference(known):
            known[part] = look_up(part)
        out = []
        for at in [i for i, p in enumerate(parts) if known[p]]:
            before, after = parts[max(0, at - CONTEXT) : at], parts[at + 1 : at + 1 + CONTEXT]
            opened = any(p[0] in QUOTES for p in [*before, parts[at]])
            closed_ = any(p.rstrip(".,;:!?")[-1:] in QUOTES for p in [parts[at], *after])
            around = {w for p in [*before, *after] if not (known.get(p) or "").endswith(EXACT) for w in letters_of(p.lower())}
            out.append((known[parts[at]], ["<quoted>" if opened and closed_ else "<plain>", *sorted(around)]))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return out

    return hits_of


def _document_counts(labelled: DataFrame, features: Callable[[str | None], set[str]]) -> DataFrame:
    """Per feature, in how many documents with label 1 and with label 0 it occurs; the empty feature is in all."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                seen[label == 1].update({*features(text), ""})
        for n, found in zip(("others", "toxic"), seen):
            names = pa.array(found, pa.string())
            numbers, zeros = pa.array(found.values(), pa.int64()), pa.array([0] * len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([names, *((numbers, zeros) if n == "toxic" else (zeros, numbers))], ["feature", "toxic", "others"])

    return labelled.mapInArrow(counts, "feature string, toxic long, others long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("others").alias("others")
    )


def beginnings(text: str | None) -> set[str]:
    """All beginnings of the words of a text, and the words themselves with an end mark."""
    words = {w + END for part in set(text.split() if text else ()) for w in letters_of(part.lower())}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def fit(labelled: DataFrame) -> dict:
    """Learn terms, their weights and those of contexts from a frame of texts and labels (1 is toxic).

    Terms are the longest beginnings of words that are typical of toxic
    documents: whole words where one form prevails, stems where many do. A
    second pass weighs each term, spelled right or wrong, and each context
    word by the log ratio of its shares in toxic and other documents.
    """
    counts = _document_counts(labelled, beginnings)
    totals = counts.filter("feature = ''").first()
    toxic, others = (totals["toxic"], totals["others"]) if totals else (0, 0)
    if not toxic or not others:
        return {"terms": [], "weights": {}, "contexts": {}, "prior": math.log((toxic + 0.5) / (others + 0.5))}
    typical = counts.filter(
        (F.col("feature") != "")
        & (F.col("toxic") >= max(3, LEAST_SHARE * toxic))
        & (F.col("toxic") / toxic >= LEAST_RATIO * (F.col("others") + 0.5) / others)
    )
    support = {row["feature"]: row["toxic"] for row in typical.collect()}
    # A beginning gives way to a longer one with nearly its support, and stems cover what begins with them.
    ends = [t for t in support if not any(len(o) == len(t) + 1 and o.startswith(t) and n >= 0.8 * support[t] for o, n in support.items())]
    terms = sorted(t for t in ends if not any(t != o and t.startswith(o) for o in ends))

    matchers: list[Callable] = []

    def features(text: str | None) -> set[str]:
        # Made once in each task.
        if not matchers:
            matchers.append(text_matcher(terms, {}))
        hits = matchers[0](text)
        near = {f"near {w}" for term, context in hits if term.endswith(EXACT) for w in context}
        return {term for term, _ in hits} | (near or {"<none>"})

    rows = _document_counts(labelled, features).filter("toxic + others >= 20 or feature not like 'near %'").collect()
    found = {r["feature"]: (r["toxic"], r["others"]) for r in rows}
    ratio = lambda t, o, a, b: math.log((t + 0.5) / (a + 1)) - math.log((o + 0.5) / (b + 1))

    def weight(term: str, form: str) -> float:
        """Misspelled forms weigh as much as the term until labelled documents tell otherwise."""
        t, o = found.get(term + EXACT, (0, 0))
        if form != "0":
            own = found.get(f"{term}~{form}", (0, 0))
            t, o = (n + INHERITED * (all_ + 0.5) / (t + o + 1) - 0.5 for n, all_ in zip(own, (t, o)))
        return ratio(t, o, toxic, others)

    weights = {f"{term}~{form}": weight(term, form) for term in terms for form in ("0", "1", "2", "1*", "2*")}
    no_hit = found.get("<none>", (0, 0))
    with_hit = toxic - no_hit[0], others - no_hit[1]
    return {
        "terms": terms,
        # Misspelled forms that clean documents hold nearly as often are no hits.
        "weights": {f: w for f, w in weights.items() if w >= LEAST_TRUST * weights[f.split("~")[0] + EXACT]},
        # Among documents with a hit, so that a context only tells how terms are used.
        "contexts": {f[5:]: ratio(*n, *with_hit) for f, n in found.items() if f.startswith("near ")},
        "prior": math.log((no_hit[0] + 0.5) / (no_hit[1] + 1)),
    }


def with_toxicity(docs: DataFrame, model: dict, text_column: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a double column ``into``: how likely a text is toxic, from 0 to 1.

    A text starts from the odds of labelled documents without any term. Each
    hit adds its term's weight and that of its context, which can cancel the
    term but not count against other hits. Null and empty texts, and texts
    without a hit, get the starting odds. Other columns pass through; one
    already named ``into`` is replaced.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast({"model": model, "known": {}})

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value["model"]
        hits_of = text_matcher(model["terms"], shared.value["known"])
        weights, contexts = model["weights"], model["contexts"]
        for texts in batches:
            out = []
            for text in texts.to_pylist():
                odds = model["prior"]
                for term, context in hits_of(text):
                    if term in weights:
                        use = sum(contexts.get(word, 0.0) for word in context)
                        odds += max(0.0, weights[term] + max(-8.0, min(2.0, use)))
                out.append(1 / (1 + math.exp(-min(odds, 30.0))))
            yield pa.array(out, pa.float64())

    return docs.withColumn(into, score(text_column))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out quarter."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = in_fold("doc_id", 4, 2)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    picked = about(labels.filter(~held_out & F.col("toxic").isNotNull()), SAMPLE_DOCS, "doc_id")
    # About SAMPLE_DOCS ids and labels.
    labelled = docs.join(F.broadcast(picked), "doc_id").select("text", "toxic")
    scored = with_toxicity(docs, fit(labelled))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted")
    )
