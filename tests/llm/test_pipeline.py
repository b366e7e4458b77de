"""The whole way from documents to packed sequences, over small made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline
from orderlake.llm.tables import read

SCHEMA = "doc_id long, text string, source string"


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda: "\n".join(" ".join(f"{rng.choice(['river', 'stone', 'old', 'under'])}{rng.randrange(10**6)}" for _ in range(12)) for _ in range(8))
    item = " ".join(f"question{i}" for i in range(15))
    texts = {i: prose() for i in range(8)}
    clean = set(texts)
    texts |= {
        20: texts[0], 21: texts[1].replace("river", "brook", 1), 22: "too short", 23: None, 24: "word " * 90,
        25: prose() + "\n" + item, 26: prose() + "\nPrivacy Policy - Terms of Use\n" + texts[2].split("\n")[3],
    }
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = read(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "tested-stage")
        assert docs.columns == ["doc_id", "text", "source"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept[26] == "\n".join(texts[26].split("\n")[:8]) and all(kept[i] == texts[i] for i in clean)

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == clean | {26}
    for r in pieces:
        assert r.doc_tokens == sum(other.length for other in pieces if other.doc_id == r.doc_id)
