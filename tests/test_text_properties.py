"""Property test of text cleaning against the rule stated with Python's string methods."""

from __future__ import annotations

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from domainlex.functions import text

# The white space removed at both ends: Python's str.strip() default set.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def clean_by_rule(value: str) -> str:
    lowered = value.lower().strip(WHITESPACE)
    return "".join(ch if ("a" <= ch <= "z" or ch == " ") else " " for ch in lowered)


ALPHABET = st.sampled_from(list("aZ mq,.!'\t\n\r\x0b\x0c 　 ÉßİKκΣ日") + ["\U0001F600", "\U0001F44D"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40))
def test_cleaning_matches_rule(spark, values):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.c for r in frame.select("i", text.clean_text("t").alias("c")).collect()}
    for i, v in enumerate(values):
        assert got[i] == clean_by_rule(v), repr(v)
        assert set(got[i]) <= set("abcdefghijklmnopqrstuvwxyz ")


def test_long_gap_inside_a_text_is_cleaned_in_time(spark):
    gap = " " * 300_000
    frame = spark.createDataFrame([(f" Good{gap}bad ",)], "t string").select(text.clean_text("t").alias("c"))
    start = time.monotonic()
    assert frame.first().c == f"good{gap}bad"
    assert time.monotonic() - start < 10
