"""Corpus operators on small rows: brute force, exact round trips, and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from domainlex.llm import byte_bpe, fingerprints, kd_shards, line_dedup, near_duplicates, private_spans, rp_forest
from domainlex.llm import queries, source_mix, toxicity, url_rules

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, hash int"


def documents(spark, texts, source="s"):
    """A table of documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), "x", 1) for i, text in enumerate(texts)], SCHEMA)


def words(rng, count):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


ODD = [None, "", " \n\t", "one", "one", "word " * 30_000]


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(1), list(ODD)
    for _ in range(12):
        base = words(rng, 60).split()
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 4, 8):
            copy = list(base)
            for at in rng.sample(range(60), changes):
                copy[at] = "new"
            texts.append(" ".join(copy).upper())
    sets = [shingles(text, 5) for text in texts]
    roots = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    roots[a] = roots[b] = min(roots[a], roots[b])
    for found in (near_duplicates.near_duplicates(documents(spark, texts)), fingerprints.similar_documents(documents(spark, texts))):
        assert {row.doc_id: row.component_id for row in found.collect()} == dict(enumerate(roots))
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def shingles(text, width):
    found = (text or "").lower().split()
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_linked_vectors_equal_brute_force(spark):
    rng, rows = random.Random(2), [(0, None), (1, [0.0] * 8), (2, [float("nan")] * 8), (3, [None] * 8), (4, [1.0] * 3)]
    for group in range(40):
        base = [rng.gauss(0, 1) for _ in range(8)]
        rows += [(10 * group + 10 + i, [x + rng.gauss(0, 0.1 * i) for x in base]) for i in range(6)]
        rows.append((10 * group + 19, base))
    usable = {i: v for i, v in rows if i > 4}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    expected = {i: sum(cosine(usable[i], w) >= 0.9 for j, w in usable.items() if j != i) if i in usable else 0 for i, _ in rows}
    found = rp_forest.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {row.vec_id: row.n_links for row in found} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)


def test_deep_trees_find_the_links_of_a_dense_topic(spark, monkeypatch):
    """Nine levels, and a third of the vectors have cosines near 0.8 to each other."""
    monkeypatch.setattr(rp_forest, "LEAF_ROWS", 8)
    monkeypatch.setattr(rp_forest, "BLOCK_ROWS", 25)
    rng = np.random.default_rng(3)
    vectors = rp_forest.unit(rng.standard_normal((3_000, 32)))
    vectors[:1_000] = rp_forest.unit(0.8 ** 0.5 * vectors[0] + 0.2 ** 0.5 * vectors[:1_000])
    assert rp_forest.Forest(vectors, len(vectors), 0.9).depth == 9
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    found = {row.vec_id: row.n_links for row in rp_forest.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert all(found[i] <= expected[i] for i in found)
    assert sum(found.values()) >= 0.99 * expected.sum() > 1_000


def test_private_spans_separate_numbers_side_by_side(spark):
    phone, card, mail = "+1 (212) 555-0123", "4111111111111111", "ann.lee@mail.example.com"
    plain = [f"call {phone} now", f"pay {card} now", f"write {mail} now", "host 10.1.2.3 is up", "order 4111111111111112 came", "v 2.0.1"]
    texts = [*ODD, *plain * 5, f"see {phone} {card} now", "9" * 50_000, "a" * 50_000 + "@"]
    docs = documents(spark, texts)
    rows = private_spans.find_private_spans(docs, private_spans.train_field(docs)).collect()
    found = {row.doc_id: [texts[row.doc_id][s.start:s.end] for s in row.spans] for row in rows}
    joined = len(texts) - 3
    assert found[joined] == [card, phone] and not next(row for row in rows if row.doc_id == joined).pattern_spans
    assert [found[len(ODD) + i] for i in range(6)] == [[phone], [card], [mail], ["10.1.2.3"], [], []]
    assert not any(found[i] for i in (*range(len(ODD)), joined + 1, joined + 2))


def test_shards_hold_nearly_equal_bytes(spark):
    rng = random.Random(3)
    docs = documents(spark, [None, "", *("x" * rng.randrange(400) for _ in range(3000))])
    rows = kd_shards.shard_documents(docs, 7).collect()
    sizes = [sum(row["size"] for row in rows if row.shard == shard) for shard in range(7)]
    assert len(rows) == 3002 and max(sizes) - min(sizes) <= 3 * 416
    for shard in range(7):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert kd_shards.shard_documents(documents(spark, []), 7).count() == 0


def test_repeated_lines_stay_in_the_first_document(spark):
    texts = [*ODD, "A shared line here\nown", "b\n  a SHARED line here\t\nb", "a shared line here", "short\nshort"]
    rows = line_dedup.drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows[len(ODD):]] == ["A shared line here\nown", "b\nb", "", "short\nshort"]
    assert [(row.n_lines, row.n_dropped) for row in rows[len(ODD):]] == [(2, 0), (3, 1), (1, 1), (2, 0)]
    assert [row.text for row in rows[:len(ODD)]] == [text or "" for text in ODD] and rows[0].hash == 1


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_bpe_equals_a_known_encoder_and_round_trips(spark, ranks):
    texts = [*ODD, "It's  naïve — 12345 \U0001f600\n\n  x", "z" * 3000, " 　 é́ ß"]
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(documents(spark, texts), ranks)
    rows = {row.doc_id: row for row in byte_bpe.decode_ids(encoded, ranks).collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == known.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_bpe_prefixes_appends_and_edits_equal_encoding_anew(ranks):
    vocabulary, rng = byte_bpe.Vocabulary(ranks), random.Random(4)
    piece = byte_bpe.PrefixEncoding(vocabulary, b"understand")
    for _ in range(60):
        at, more = rng.randrange(len(piece.piece) + 1), bytes(rng.choices(b"theinganders", k=4))
        piece.append(more) if rng.random() < 0.5 else piece.replace(at, min(len(piece.piece), at + 3), more)
        assert piece.ids() == vocabulary.merged(piece.piece)
        assert piece.ids(at) == vocabulary.merged(piece.piece[:at]) if at else True


def test_url_rules_nest(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/x/", "allow"), ("b.a.net", "/", "block")], "host string, path string, verdict string")
    urls = {"http://a.net/x/1": "allow", "http://a.net/y": "block", "https://c.B.a.NET/x/": "block", "http://ba.net/": "block", "http://anet/": "none",
            "a.net/x/": "none", None: "none", "": "none", "http://b.a.net/": "block", "http://a-b.net.org/": "none"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = url_rules.judge_urls(pages, rules, default="none").collect()
    assert {row.page_id: row.verdict for row in rows} == dict(enumerate(urls.values()))


def test_mix_reaches_its_targets_and_caps_small_sources(spark):
    docs = documents(spark, [None, "", *["a b c d"] * 600], "big").union(
        documents(spark, ["a b"] * 40, None).withColumn("doc_id", F.col("doc_id") + 1000))
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == 642
    for size, target in ((2400, 2480 - 240), (80, 240)):
        own = [row for row in rows if row.source_size == size]
        assert {row.target for row in own} == {target} and abs(sum(row.taken for row in own) - target) <= 4
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_toxicity_learns_folds_and_excepts(spark):
    rng = random.Random(5)
    clean = [words(rng, 30) for _ in range(150)]
    toxic = [f"{words(rng, 12)} wretched {words(rng, 5)} wretched {words(rng, 8)}" for _ in range(50)]
    texts = [*ODD, *clean, *toxic]
    labels = spark.createDataFrame([(i, int(i >= 156)) for i in range(6, 206)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels)
    tests = [*ODD, words(rng, 30), f"you wr3tchеd wrétched {words(rng, 5)}"]
    scores = {row.doc_id: row.toxicity for row in toxicity.score_texts(documents(spark, tests), lexicon).collect()}
    assert scores[len(tests) - 1] > 0.5 > max(scores[i] for i in range(len(tests) - 1))
    excepted = toxicity.Matcher(toxicity.Lexicon({"wretch": 3.0}, ("the wretched",)))
    assert not excepted.hits(" the wretched ") and excepted.hits(" a wretched ")


def test_toxicity_learns_short_words_whole(spark):
    """The toxic word is made up for the test."""
    rng = random.Random(7)
    texts = [*(words(rng, 30) for _ in range(150)), *(f"{words(rng, 12)} zug {words(rng, 5)} zug {words(rng, 8)}" for _ in range(50))]
    labels = spark.createDataFrame([(i, int(i >= 150)) for i in range(200)], "doc_id bigint, toxic int")
    matcher = toxicity.Matcher(toxicity.learn_lexicon(documents(spark, texts), labels))
    assert matcher.score(f"{words(rng, 5)} Zug, {words(rng, 5)} zug") > 0.5 > matcher.score(f"{words(rng, 5)} zugabe {words(rng, 5)} zugabe")


def test_fingerprints_follow_descending_ids(spark):
    rng = random.Random(6)
    texts = [*ODD, *(words(rng, 60) for _ in range(50))]
    rows = {row.doc_id: row for row in fingerprints.compare_with_next(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        now, after = text or "", texts[i - 1] or ""
        cut = len(now) // 3
        assert hashlib.sha256(rows[i].edited.encode()).digest() == hashlib.sha256((now[:len(now) - cut] + after[:cut]).encode()).digest()
    assert rows[3].fingerprint == rows[4].fingerprint and rows[4].near_next == 1
    assert fingerprints.compare_with_next(documents(spark, [])).count() == 0


def test_fingerprinted_documents_are_grouped(spark, tmp_path):
    rng = random.Random(8)
    texts = [words(rng, 60) for _ in range(10)]
    texts += [f"{text} new" for text in texts[-5:]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row.doc_id: row for row in queries.fingerprinted_documents(spark, str(tmp_path)).collect()}
    assert {i: row.component_id for i, row in rows.items()} == {i: i if i < 10 else i - 5 for i in range(15)}


def test_groups_reach_fingerprints_without_a_shuffle_of_fingerprints(spark):
    rng = random.Random(10)
    frame = documents(spark, [words(rng, 12) for _ in range(40)]).withColumn("doc_id", F.expr("CASE WHEN doc_id = 0 THEN NULL WHEN doc_id = 3 THEN 4 ELSE doc_id END"))
    groups = spark.createDataFrame([(4, 1), (39, 2), (20, 5)], "doc_id bigint, component_id bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        compared = fingerprints.compare_with_next(frame, groups=groups)
        plan = compared._jdf.queryExecution().executedPlan().toString()
        found = sorted((row.doc_id or 0, row.component_id or 0) for row in compared.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange" not in plan[:plan.index("MapInArrow")]
    assert found == sorted((i, {4: 1, 39: 2, 20: 5}.get(i, i)) for i in [0, 1, 2, 4, *range(4, 40)])


@pytest.mark.parametrize("text", ["one", "one two", "one two three", "one two three four"])
def test_a_table_with_one_short_text(spark, tmp_path, text):
    documents(spark, [text]).write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.near_duplicate_documents(spark, str(tmp_path)).first()
    assert (row.n_shingles, row.component_id, row.kept) == (1, 0, True)
    assert queries.fingerprinted_documents(spark, str(tmp_path)).first().near_next == 1


def test_next_documents_are_found_across_many_ranges(spark):
    """More partitions than documents, with missing and repeated ids."""
    rng = random.Random(9)
    texts = [words(rng, 12) for _ in range(60)]
    frame = documents(spark, texts).withColumn("doc_id", F.expr("CASE WHEN doc_id < 2 THEN NULL WHEN doc_id = 3 THEN 4 ELSE doc_id END"))
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        rows = fingerprints.compare_with_next(frame).select("doc_id", "edited").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    edited = {row.doc_id: row.edited for row in rows}
    assert len(rows) == 60
    for i in range(6, 60):
        cut = len(texts[i]) // 3
        assert edited[i] == texts[i][:len(texts[i]) - cut] + texts[i - 1][:cut]


def test_mix_comes_near_targets_with_few_uneven_documents(spark):
    rng = random.Random(10)
    rows = [(i, words(rng, rng.choice([5, 20, 60, 200])), "en", source, 1, "x", 1) for source in ("a", "b", "c", None) for i in range(ord(source or "d"), 4000, 97)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({(row.source_size, row.target) for row in mixed}) == 4
    for source, target in {(row.source_size, row.target) for row in mixed}:
        taken = sum(row.taken for row in mixed if row.source_size == source)
        assert abs(taken - target) <= 0.05 * target and all(row.taken <= 3 * row["size"] for row in mixed)


def test_equal_texts_with_different_labels_count_as_toxic(spark):
    texts = ["same text here"] * 8 + ["another text"]
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] + [(8, 0)], "doc_id bigint, toxic int")
    found = {toxicity.learn_lexicon(documents(spark, texts).repartition(i + 1), labels).calibration for i in range(2)}
    assert len(found) == 1
