"""The split that keeps linked reviews together, and numbering rows, against brute force. All reviews are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from domainlex import schemas
from domainlex.operators import analysis, linked_split
from domainlex.operators.ranking import numbered
from domainlex.plans import study


def made_up_reviews(rng, count, identifiers, texts):
    rows = []
    for line in range(count):
        identifier, label = f"A-{rng.randrange(identifiers)}", rng.random() < 0.7
        text = rng.choice([None, "", "  ", *(f"text {chr(97 + rng.randrange(26))}{rng.randrange(texts) * 'x'}" for _ in range(9))])
        rows.append((rng.choice(["Toys", "Garden"]), "file", line, identifier, "A", identifier[2:], 5.0 if label else 1.0, text, label))
    return rows + rows[:5]


def groups_by_hand(rows):
    """The group of each row: linked identifiers and texts of its category, merged until nothing changes."""
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node
    for category, _, _, identifier, *_, text, _ in rows:
        node = (category, "id", identifier)
        parent[root(node)] = root((category, "text", text)) if text and text.strip() else root(node)
    return [root((row[0], "id", row[3])) for row in rows]


def check_split(rows, split, share):
    """Groups stay whole, and every stratum misses its share by no more than its two largest groups."""
    groups = groups_by_hand(rows)
    sides = defaultdict(set)
    strata, tested = defaultdict(Counter), Counter()
    for row, group in zip(rows, groups):
        side = split[row[2]]
        sides[group].add(side)
        strata[row[0], row[-1]][group] += 1
        tested[row[0], row[-1]] += side == "test"
    assert all(len(found) == 1 for found in sides.values())
    for stratum, sizes in strata.items():
        assert abs(tested[stratum] - share * sum(sizes.values())) <= sum(size for _, size in sizes.most_common(2)) + 1e-9


@pytest.mark.parametrize("count,identifiers,texts,share", [(600, 500, 30, "1/5"), (600, 60, 90, "1/5"), (400, 300, 1, "3/10"), (3, 2, 2, "1/5")])
def test_linked_rows_stay_on_one_side(spark, count, identifiers, texts, share):
    rng = random.Random(count + texts)
    rows = made_up_reviews(rng, count, identifiers, texts)
    frame = spark.createDataFrame(rows, schemas.PREPARED)
    found = linked_split.leak_free_split(frame.repartition(7), test_fraction=Fraction(share)).collect()
    assert Counter(tuple(row)[:-1] for row in found) == Counter(rows)
    split = {row.line_no: row.split for row in found}
    check_split(rows, split, float(Fraction(share)))
    rng.shuffle(rows)
    again = linked_split.leak_free_split(spark.createDataFrame(rows, schemas.PREPARED).coalesce(1), test_fraction=Fraction(share)).collect()
    assert {row.line_no: row.split for row in again} == split


def test_stored_reviews_do_not_leak(spark, sf001, odd):
    for tables in (sf001, odd):
        found = study.leak_free_split(spark, tables).cache()
        assert analysis.split_leakage(found).count() == 0
        texts = found.where(F.col("cleanedReview").rlike("[a-z]")).groupBy("category", "cleanedReview").agg(F.count_distinct("split").alias("sides"))
        assert texts.where("sides > 1").count() == 0
        assert found.exceptAll(study.prepare_reviews(spark, tables).withColumn("split", F.lit("test"))).where("split = 'test'").count() == 0
        rows = [tuple(row)[:2] + (number,) + tuple(row)[3:] for number, row in enumerate(found.collect())]
        check_split([row[:-1] for row in rows], {row[2]: row[-1] for row in rows}, 0.2)
        found.unpersist()


def test_empty_table_is_split_into_nothing(spark):
    assert linked_split.leak_free_split(spark.createDataFrame([], schemas.PREPARED)).count() == 0


def test_some_arc_holds_the_share_of_both_labels():
    rng = np.random.default_rng(5)
    for _ in range(300):
        size = rng.integers(1, 12)
        positive, negative = rng.integers(0, 9, size), rng.integers(0, 3, size)
        rows = positive + negative + (positive + negative == 0)
        positive = np.minimum(positive, rows)
        cover = linked_split.arc_cover(rows.astype(float), positive.astype(float), 0.2)
        assert abs(cover @ rows - 0.2 * rows.sum()) < 1e-6 and abs(cover @ positive - 0.2 * positive.sum()) < 1e-6
        assert ((cover > 1e-9) & (cover < 1 - 1e-9)).sum() <= 2 and cover.max() <= 1 + 1e-9


def test_rows_are_numbered_in_order(spark):
    rng = random.Random(6)
    values = [rng.choice([None, *range(50)]) for _ in range(500)]
    frame = spark.createDataFrame(list(enumerate(values)), "id int, value int").repartition(9)
    rows = numbered(frame, [F.col("value").desc_nulls_last(), F.col("id").asc()], "position").collect()
    expected = sorted(enumerate(values), key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert [(row.id, row.value) for row in sorted(rows, key=lambda row: row.position)] == expected
    assert sorted(row.position for row in rows) == list(range(1, 501))
