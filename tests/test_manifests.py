"""Parsing rules of manifests and stored lexicon files, on small files made up for the test."""

from __future__ import annotations

import math

from domainlex import schemas
from domainlex.sources import lexicon_store, manifests


def test_name_manifest_lines(spark):
    # A manifest made up for the test: CRLF and LF endings, blank and tab-only lines, a repeat.
    content = "Alpha\r\nBeta\n\r\n\t\nAlpha\r\n Gamma Delta \nepsilon\r"
    rows = spark.createDataFrame([("review-urls/reviews.txt", content)], schemas.TEXT_FILES)
    names = sorted(r.category for r in manifests.manifest_names(rows).collect())
    assert names == [" Gamma Delta ", "Alpha", "Beta", "epsilon"]


def test_url_manifest_names(spark):
    # URLs made up for the test, separated by assorted white space.
    content = "http://h/x/reviews_A_B_5.json.gz \t http://h/reviews_C_5.json\r\nhttp://h/other.txt\n\n"
    rows = spark.createDataFrame([("review-urls/reviews_urls.txt", content)], schemas.TEXT_FILES)
    got = {r.url: (r.file_name, r.file_stem, r.category) for r in manifests.url_manifest(rows).collect()}
    assert got == {
        "http://h/x/reviews_A_B_5.json.gz": ("reviews_A_B_5.json.gz", "reviews_A_B_5", "A_B"),
        "http://h/reviews_C_5.json": ("reviews_C_5.json", "reviews_C_5", "C"),
        "http://h/other.txt": ("other.txt", "other", None),
    }


def test_stored_lexicon_lines(spark):
    # Lexicon files made up for the test, with marker and checksum files beside the parts.
    part = 'good,0.5\n"",0.25\n,0.125\nnan,1e-05\nnull,-0.0\nna,-2.5E-3\nlonely\n\n'
    files = [
        ("lexicon/reviews_Toys_5/_SUCCESS", ""),
        ("lexicon/reviews_Toys_5/part-00000-a-c000.csv", part),
        ("lexicon/reviews_Toys_5/.part-00000-a-c000.csv.crc", "crc32:0"),
        ("lexicon/reviews_Toys_5/part-00001-b-c000.csv", "good,0.75\n"),
        ("lexicon/scratch_Toys/part-00000-c-c000.csv", "bad,-1\n"),
    ]
    rows = spark.createDataFrame(files, schemas.TEXT_FILES)
    got = sorted(((r.word, r.score) for r in lexicon_store.read_stored_lexicon(rows, "Toys").collect()),
                 key=lambda t: (t[0] is None, t[0] or "", -1 if t[1] is None else t[1]))
    assert [w for w, _ in got] == ["good", "good", "lonely", "na", "nan", "null", None, None]
    scores = dict((w, s) for w, s in got if w is not None and w != "good")
    assert scores["nan"] == 1e-05 and scores["na"] == -0.0025 and scores["lonely"] is None
    assert scores["null"] == 0.0 and math.copysign(1.0, scores["null"]) == -1.0
    stored = {(r.category, r.word) for r in lexicon_store.stored_lexicons(rows).collect()}
    assert {c for c, _ in stored} == {"Toys"}
