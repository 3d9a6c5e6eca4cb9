"""Which documents each stage of the corpus pipeline keeps, on made-up texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corvid.llm import bpe

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "ri", "mu") for b in ("la", "ne", "to", "si", "du") for c in ("n", "r", "s", "m", "ve")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(i) for i in range(40)}
    texts[100] = texts[0]  # an exact copy
    texts[101] = "short"
    texts[102] = None
    texts[103] = prose(50, 60) + "\n" + prose(99, 40) + "\n" + prose(51, 60)  # holds the benchmark item
    texts[104] = prose(52) + " write to some.one@mail.example.com today"  # an invented address
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    rows += [rows[3], rows[3], (None, prose(60), "en", None, 1), (None, prose(60), "en", None, 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, tables, scratch_dir):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        kept[name] = sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.select("doc_id").collect())
        assert name == "token ids" or docs.columns == columns
    good = [*range(40), 100, 103, 104]
    assert kept["quality rules"] == sorted([*good, 3, 3, -1, -1])
    single = kept["near-duplicates"]
    assert len(single) == 43 and single.count(3) == single.count(-1) == 1 and (0 in single) != (100 in single)
    assert kept["benchmark decontamination"] == [i for i in single if i != 103]
    assert kept["personal data"] == kept["token ids"] == kept["benchmark decontamination"]
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert rows[104]["text"] == prose(52) + " write to [EMAIL] today" and rows[5]["text"] == prose(5)
    assert all(r["n_tokens"] == len(bpe.unpack(r["token_ids"])) > 0 for r in rows.values())


def test_pipeline_runs_on_empty_tables(spark, tables, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
