"""Upkeep jobs that run twice, and lines that try to close the parser's wrapper."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from domainlex import schemas
from domainlex.operators import analysis
from domainlex.plans import jobs
from domainlex.session import spread
from domainlex.sources import manifests


def _lines(spark, values, source_file="other.json.gz"):
    rows = [(source_file, number, value) for number, value in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string").selectExpr(
        "source_file", "line_no", "value", "timestamp'2014-09-01 00:00:00' AS landed_at")


def test_ingest_twice_adds_nothing_without_a_category(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "study")
    lines = _lines(spark, ['{"overall": 5.0, "asin": "A"}', "not json"])
    assert [jobs.ingest_landed_job(spark, lines, root).count() for _ in range(3)] == [1, 1, 1]


def _url_list(spark, *names):
    content = "\n".join(f"http://files.invalid/reviews_{name}_5.json.gz" for name in names)
    return spark.createDataFrame([(manifests.URL_MANIFEST, content)], schemas.TEXT_FILES)


def test_similarity_lists_pairs_that_share_no_word(spark):
    rows = [("a", "x", 1.0), ("a", "y", -1.0), ("a", "z", 0.5), ("b", "x", 2.0), ("b", "y", 1.0), ("b", "z", 1.5), ("c", "w", 1.0), ("c", "", 1.0)]
    pairs = analysis.lexicon_similarity(spark.createDataFrame(rows, "category string, word string, score double"))
    found = {(row.category_a, row.category_b): tuple(row)[2:] for row in pairs.collect()}
    assert found == {("a", "b"): (3, pytest.approx(2 / 3), pytest.approx(0.9607689228)), ("a", "c"): (0, None, None), ("b", "c"): (0, None, None)}


def test_tables_of_several_files_are_not_shuffled(spark):
    folder = tempfile.mkdtemp(prefix="spread-")
    for files in (1, 2):
        spark.range(100).repartition(files).write.parquet(f"{folder}/{files}")
        plan = spread(spark.read.parquet(f"{folder}/{files}"), 50)._jdf.queryExecution().executedPlan().toString()
        assert ("Exchange" in plan) == (files == 1)
