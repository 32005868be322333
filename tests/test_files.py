"""Reading real files: landed JSON Lines (gzip) and stored lexicon folders."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from domainlex.sources import lexicon_store, tables


def test_study_from_files(spark):
    # Reviews invented for the test; the manifest mixes line ends and lists a name without reviews.
    from domainlex.plans import jobs
    folder = tempfile.mkdtemp(prefix="study-files-")
    os.makedirs(os.path.join(folder, "review-urls"))
    with open(os.path.join(folder, "review-urls", "reviews.txt"), "w", encoding="utf-8", newline="") as out:
        out.write("Tea\r\n\nInk\nNone_Yet\r\n")
    for category in ("Tea", "Ink", "Unlisted"):
        with gzip.open(os.path.join(folder, f"reviews_{category}_5.json.gz"), "wt", encoding="utf-8") as out:
            for number in range(20):
                stars, word = (5.0, "good") if number % 2 else (1.0, "bad")
                out.write(json.dumps({"asin": f"A{number}", "reviewerID": "R", "overall": stars, "reviewText": word}) + "\n")
    root = os.path.join(folder, "study")
    cells = jobs.sentiment_study_from_files(spark, folder, folder, root).collect()
    assert {(r.review_category, r.lexicon_category, r.review_set) for r in cells} == {
        (a, b, which) for a in ("Tea", "Ink") for b in ("Tea", "Ink") for which in ("train", "test")}
    assert all((r.tp, r.tn, r.fp, r.fn) == ((8, 8, 0, 0) if r.review_set == "train" else (2, 2, 0, 0)) for r in cells)
    landed_rows = spark.read.parquet(os.path.join(root, "landed_reviews")).count()
    assert jobs.land_review_files_job(spark, folder, root).count() == landed_rows == 60


def test_lexicon_folders_match_table_parse(spark, sf001):
    files = tables.read_lexicon_files(spark, sf001).collect()
    root = tempfile.mkdtemp(prefix="lexicon-files-")
    for f in files:
        path = os.path.join(root, f.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(f.content)
    from_files = lexicon_store.read_lexicon_folders(spark, os.path.join(root, "lexicon")).collect()
    from_table = lexicon_store.stored_lexicons(tables.read_lexicon_files(spark, sf001)).collect()
    assert sorted(map(tuple, from_files), key=lambda t: (t[0], t[1] is None, t[1] or "", t[2])) == \
        sorted(map(tuple, from_table), key=lambda t: (t[0], t[1] is None, t[1] or "", t[2]))
    assert {r.category for r in from_files} == {"Audio_Gear", "Garden_Tools", "Toddler_Care", "Video_Streaming",
                                                "Wall_Art"}


@pytest.mark.parametrize("word", ["null", "nan", "na"])
def test_lexicon_csv_keeps_word_like_nulls(spark, word):
    root = tempfile.mkdtemp(prefix="lexicon-words-")
    df = spark.createDataFrame([("c", word, 0.5), ("c", "", -0.0)], "category string, word string, score double")
    lexicon_store.write_lexicon_csv(df, os.path.join(root, "out"))
    back = {r.word: r.score for r in lexicon_store.read_lexicon_csv(spark, os.path.join(root, "out")).collect()}
    assert back == {word: 0.5, None: -0.0}


def test_command_line_runs_a_query(spark, sf0001, capsys):
    from domainlex.__main__ import main
    assert main(["list"]) == 0
    assert "cross_domain_matrix" in capsys.readouterr().out.split()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "matrix")
    assert main(["query", "category_catalog", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_study_rerun_with_overwrite_gives_same_tables(spark, sf0001):
    from domainlex.plans import jobs
    root = tempfile.mkdtemp(prefix="study-")
    reviews, manifests = tables.read_reviews(spark, sf0001), tables.read_manifests(spark, sf0001)
    first = sorted(map(tuple, jobs.sentiment_study(spark, reviews, manifests, root).collect()))
    stored = {name: sorted(map(tuple, spark.read.parquet(os.path.join(root, name)).collect()))
              for name in ("processed", "split")}
    with pytest.raises(Exception):
        jobs.prepare_reviews_job(spark, reviews, manifests, root)
    second = sorted(map(tuple, jobs.sentiment_study(spark, reviews, manifests, root, mode="overwrite").collect()))
    assert first == second and len(first) > 0
    for name, rows in stored.items():
        assert sorted(map(tuple, spark.read.parquet(os.path.join(root, name)).collect())) == rows


def test_rating_lexicon_folders_read_back(spark, sf001):
    from domainlex.plans import jobs
    root = tempfile.mkdtemp(prefix="rating-")
    trained = jobs.train_rating_lexicons_job(spark, tables.read_reviews(spark, sf001),
                                             tables.read_manifests(spark, sf001), root)
    folders = sorted(os.listdir(os.path.join(root, "rating_lexicons")))
    assert folders and all(f.startswith("reviews_") and f.endswith("_5") for f in folders)
    back = lexicon_store.read_lexicon_folders(spark, os.path.join(root, "rating_lexicons"))
    def order(row):
        return row[0], row[1] is None, row[1] or ""
    want = sorted(((r.category, r.word if r.word != "" else None, r.score) for r in trained.collect()
                   if r.score is not None), key=order)
    got = sorted(((r.category, r.word, r.score) for r in back.collect() if r.score is not None), key=order)
    assert [(c, w) for c, w, _ in got] == [(c, w) for c, w, _ in want]
    assert all(g[2] == pytest.approx(w[2], abs=1e-15) for g, w in zip(got, want))


def test_predictions_survive_the_csv_round_trip(spark, sf001):
    from domainlex.operators import scoring
    from domainlex.plans import study
    rows = study.split_rows(spark, sf001)
    lex = study.trained_lexicons(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="lexicon-csv-"), "lexicons")
    lexicon_store.write_lexicon_csv(lex, out)
    back = lexicon_store.read_lexicon_csv(spark, out)
    key = ["review_category", "review_set", "reviewID", "overall", "lexicon_category"]
    a = {tuple(r[:5]): r.pred for r in scoring.predictions(rows, lex).select(*key, "pred").collect()}
    b = {tuple(r[:5]): r.pred for r in scoring.predictions(rows, back).select(*key, "pred").collect()}
    assert a == b and a


def test_few_files_per_category_however_many_tasks_write(spark, sf0001):
    """200 tasks hold rows of three categories, one of which is large enough to be split."""
    rows = spark.range(60_000).select(F.when(F.col("id") % 20 == 0, "Toys").when(F.col("id") % 20 == 1, "Books").otherwise("Audio").alias("category"),
                                      F.sha2(F.col("id").cast("string"), 256).alias("word"), F.rand(1).alias("score")).repartition(200)
    out = os.path.join(tempfile.mkdtemp(prefix="few-files-"), "store")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        lexicon_store.write_store(rows, out)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    files = {name: len([f for f in os.listdir(os.path.join(out, f"category={name}")) if f.endswith(".parquet")]) for name in ("Toys", "Books", "Audio")}
    assert max(files.values()) <= 12 and files["Audio"] >= 2
    assert lexicon_store.read_store(spark, out).count() == 60_000
