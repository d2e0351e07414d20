"""The stages from raw documents to packed sequences: what each keeps, and going on after a stop."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = ("the harbour and lantern of quiet morning boats drift past old stone bridge toward that island with seven "
         "copper bells while we have a letter to be read in winter by candle light under grey northern skies").split()
SHARED = "This made-up licence line stands in many of the documents of this test."


@pytest.fixture()
def tables_dir(spark, tmp_path):
    """Made-up documents: thirty sound ones, a copy, one with a benchmark item, one of symbols, one empty, one null."""
    rng = random.Random(3)

    def text():
        return "\n".join(" ".join(rng.choice(WORDS) for _ in range(14)).capitalize() + "." for _ in range(12))

    texts = [text() for _ in range(30)]
    item = " ".join(rng.sample(WORDS, 20))
    texts = [f"{t}\n{SHARED}" for t in texts[:10]] + texts[10:] + [texts[20], f"{text()}\n{item}", "### | " * 90, "", None]
    rows = [(i, t, "x", 3, True) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, line_dedup string, _fp int, failed boolean").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_columns_and_clean_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir).cache()
        assert docs.columns == ["doc_id", "text", "line_dedup", "_fp", "failed"], name
        assert docs.where("line_dedup = 'x' and _fp = 3 and failed").count() == docs.count()
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert left["quality rules"] == set(range(32))
    assert left["line dedup"] == set(range(32))
    assert [r[0] for r in docs.where(f"text like '%{SHARED}%'").select("doc_id").collect()] == [9]
    assert left["near-duplicates"] == set(range(32)) - {30}
    assert left["benchmark decontamination"] == set(range(30))


def test_a_stopped_run_goes_on(spark, tables_dir, tmp_path, monkeypatch):
    ran = []

    def noted(name, stage, fails=False):
        def run(*args):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s, fails=k == 2) for k, s in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in stages])
    packed = corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/run")
    names = [name for name, _ in stages]
    assert ran == names[:3] + names[2:]
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == set(range(30))
