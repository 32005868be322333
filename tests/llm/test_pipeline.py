"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


def stored(spark, folder, rows, labels):
    spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(1)
    shared = "this line stands in many documents"
    texts = [None, "", " \n ", "one", shared, shared, *(f"{prose(rng, 30)}\n{shared}" for _ in range(60))]
    base = prose(rng, 50)
    near = [base, f"{base} end"]
    toxic = [f"{prose(rng, 12)} wretched {prose(rng, 5)} wretched" for _ in range(40)]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate([*texts, *near, *toxic])] + [(10**6, texts[10], None)]
    first_toxic = len(texts) + len(near)
    stored(spark, tmp_path, rows, [(i, int(i >= first_toxic)) for i in range(6, len(rows) - 1)])
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        path = f"{tmp_path}/{name}"
        found.write.parquet(path)
        docs = spark.read.parquet(path)
        ids[name] = sorted(row.doc_id for row in docs.select("doc_id").collect())
        assert name == "encode" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert ids["toxicity"] == [i for i, *_ in rows if not first_toxic <= i < 10**6]
    assert ids["line_dedup"] == [i for i in ids["toxicity"] if i not in (5, 10**6)]
    assert ids["near_duplicates"] == [i for i in ids["line_dedup"] if i != len(texts) + 1]
    assert set(ids["source_mix"]) <= set(ids["near_duplicates"]) and ids["encode"] == ids["source_mix"]
    assert docs.where(~F.col("lossless")).count() == 0


def test_stages_accept_an_empty_table(spark, tmp_path):
    stored(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
