"""Packing, ranked search and resampling against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from domainlex.llm import byte_bpe, lexical_search, packing, resampling

SCHEMA = "doc_id bigint, text string, item bigint, rank string, score string, length int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t", "one", "ONE", "one two", "É ÉÉ é ½٣ a\x00b\x85c", "word " * 30_000, "a" * 50_000, "x<|endoftext|>y"]


def documents(spark, texts, ids=None):
    """A table with extra columns named like those of the results."""
    return spark.createDataFrame([(i, text, 1, "x", "x", 1) for i, text in zip(ids or range(len(texts)), texts)], SCHEMA)


def prose(rng, count, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randrange(1, 3))) for _ in range(count))


def terms(text):
    lowered = (text or "").translate({code: code + 32 for code in range(65, 91)})
    return TERM.findall(lowered)


# ---------------------------------------------------------------- packing

@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_packed_pieces_hold_every_token_once(spark, ranks):
    rng = random.Random(1)
    texts = ODD + [prose(rng, rng.randrange(1, 900)) for _ in range(300)]
    ids = [*range(len(texts) - 2), 0, None]
    rows = packing.pack_documents(documents(spark, texts, ids).repartition(5), ranks).collect()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter((i, tuple(known.encode(text or "", add_special_tokens=False).ids) + (0,)) for i, text in zip(ids, texts))

    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes()) and row.length == len(row.token_ids)
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, row.token_ids, row.doc_tokens))
    once = {i: ids for (i, ids), _ in expected.items() if i not in (0, None)}
    for i, whole in once.items():
        assert tuple(token for _, ids, _ in sorted(pieces[i]) for token in ids) == whole
        assert {total for _, _, total in pieces[i]} == {len(whole)}
    assert sum(row.length for row in rows) == sum(len(ids) * times for (_, ids), times in expected.items())
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(row.length for row in rows) / 1024 * 1.05
    assert packing.pack_documents(documents(spark, []), ranks).count() == 0


def test_shortest_packs_are_filled_first():
    assert packing.shortest_pack_first({6: 1, 5: 1, 3: 1}, 10) == [(1, ((6, 1),)), (1, ((5, 1), (3, 1)))]
    assert packing.shortest_pack_first({1: 10**12}, 1024) == [(10**12 // 1024, ((1, 1024),))]
    rng = random.Random(2)
    for _ in range(50):
        histogram = {length: rng.randrange(1, 10**6) for length in rng.sample(range(1, 65), 20)}
        held = Counter()
        for packs, pattern in packing.shortest_pack_first(histogram, 64):
            assert sum(length * times for length, times in pattern) <= 64
            held.update({length: 0 for length, _ in pattern})
            for length, times in pattern:
                held[length] += times * packs
        assert held == histogram


# ---------------------------------------------------------------- ranked search

def best_documents(texts, ids, items, best=10):
    bags = [Counter(terms(text)) for text in texts]
    holders, total = sum(map(bool, bags)), sum(sum(bag.values()) for bag in bags)
    found = set()
    for item, wanted in items.items():
        scores = []
        for i, bag in zip(ids, bags):
            factor = 100 - 90 + 90 * sum(bag.values()) * holders // max(total, 1)
            score = 0
            for term in wanted:
                df = sum(term in other for other in bags)
                score += math.floor(1000 * math.log((2 * holders + 2) / (2 * df + 1))) * (10**9 * bag[term] // (1000 * bag[term] + 8 * factor))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)}
    return found


def test_ranked_documents_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    texts = ODD + [prose(rng, rng.randrange(1, 30)) for _ in range(150)]
    texts += [texts[20].upper()] * 30 + [texts[21] + " !"] * 3
    ids = [rng.randrange(10**6) for _ in texts]
    ids[30] = None
    asked = [(i % 9, prose(rng, 4)) for i in range(12)] + [(20, None), (None, "one É"), (21, "zzz"), (22, texts[20])]
    items = defaultdict(set)
    for item, text in asked:
        if text is not None:
            items[item] |= set(terms(text))
    table = spark.createDataFrame(asked, "item_id bigint, text string")
    docs = documents(spark, texts, ids).repartition(4)
    expected = best_documents(texts, ids, items)
    assert {tuple(row) for row in lexical_search.rank_documents(docs, table).select("item_id", "rank", "doc_id", "score").collect()} == expected
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 40)
    monkeypatch.setattr(lexical_search, "SCORES", 50)
    assert {tuple(row) for row in lexical_search.rank_documents(docs, table).select("item_id", "rank", "doc_id", "score").collect()} == expected
    assert lexical_search.rank_documents(documents(spark, []), table).count() == 0
    assert lexical_search.rank_documents(docs, table.limit(0)).count() == 0


# ---------------------------------------------------------------- resampling

def drawn_by_hand(texts, ids, target, longest, percent=10, min_words=20):
    def features(text):
        words = terms(text)
        return [" ".join(words[at:at + size]).encode() for size in range(1, longest + 1) for at in range(len(words) - size + 1)]
    held, wanted = (Counter(zlib.crc32(f) % 10_000 for text in side for f in features(text)) for side in (texts, target))
    held_all, wanted_all = sum(held.values()), sum(wanted.values())
    rows, candidates = {}, []
    for i, text in zip(ids, texts):
        found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (held_all + 10_000) / ((held[b] + 1) * (wanted_all + 10_000))))
                     for b in (zlib.crc32(f) % 10_000 for f in found))
        noise = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
        if len(terms(text)) >= min_words:
            candidates.append((-rows[i][2], i))
    for rank, (_, i) in enumerate(sorted(candidates)[:percent * len(candidates) // 100], 1):
        rows[i][3] = rank
    return {(i, *row) for i, row in rows.items()}


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 37), (1, 100), (1, 0)])
def test_resampled_documents_equal_brute_force(spark, longest, percent):
    rng = random.Random(4)
    texts = ODD + [prose(rng, rng.randrange(1, 80), rng.choice(["abcdefgh", "aeiou"])) for _ in range(400)]
    ids = rng.sample(range(10**6), len(texts))
    target = [prose(rng, 30, "aeiou"), "one", None]
    found = resampling.resample(documents(spark, texts, ids).repartition(4), documents(spark, target), percent=percent, longest=longest)
    assert {tuple(row) for row in found.collect()} == drawn_by_hand(texts, ids, target, longest, percent)


def test_resampling_of_repeated_and_missing_ids(spark):
    text = "aeiou " * 25
    found = resampling.resample(documents(spark, [text] * 41, [7] * 40 + [None]), documents(spark, [text]), percent=10).collect()
    assert len(found) == 41 and sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3, 4]
    assert [row.score for row in found if row.doc_id is None] == [None]
    assert resampling.resample(documents(spark, []), documents(spark, [])).count() == 0
