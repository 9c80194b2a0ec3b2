"""The pipeline's stages on a small corpus made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.test_toxic_spans import texts

EXTRA = ("id", "component", "size", "taken", "length", "toxicity", "text_hash", "paragraph", "sequence_id")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(8)
    labelled = texts(4, 260)
    passage = " ".join(rng.choice("dawn mist pier rope sail tide wharf".split()) for _ in range(60))
    docs = [(i, t if i % 20 else f"{t}\n{passage}", "xx", f"s{i % 3}") for i, (t, _) in enumerate(labelled)]
    docs += [(1000 + i, docs[2 * i][1], None, None) for i in range(10)]  # exact copies
    docs += [(2000, None, None, "s1"), (2001, "", "xx", "s1"), (2002, "word " * 9000, "xx", "s1"), (None, "no id here", "xx", None)]
    rows = [(*d, len(d[1] or ""), *["clash"] * len(EXTRA)) for d in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, label) for i, (_, label) in enumerate(labelled)] + [(5000, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, labelled, passage


def test_each_stage_takes_effect(spark, corpus):
    folder, labelled, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept[name] = docs.collect()
        assert all(r.n_chars == len(r.text or "") for r in kept[name])
    ids = {r.doc_id for r in kept["toxicity"]}
    wrong = [i for i, (_, label) in enumerate(labelled) if (i in ids) == bool(label)]
    assert len(wrong) <= 8 and {2000, 2001, 2002, None} <= ids
    ids = [r.doc_id for r in kept["near duplicates"]]
    assert len(ids) == len(set(ids)) and not [i for i in ids if i and 1000 <= i < 1010 and 2 * (i - 1000) in ids]
    assert {2000, 2001, 2002, None} <= set(ids)
    assert sum(passage in (r.text or "") for r in kept["near duplicates"]) > 1
    assert sum(passage in (r.text or "") for r in kept["repeated paragraphs"]) == 1
    assert len(kept["repeated paragraphs"]) == len(ids)
    assert {r.doc_id for r in kept["source mix"]} <= set(ids) and len(kept["source mix"]) > 100

    packed = pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in kept["source mix"]}
    assert max(r.offset + r.length for r in packed) <= 4096


def test_stages_on_empty_documents(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, corpus[0]).collect() == []
