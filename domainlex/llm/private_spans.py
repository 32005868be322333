"""Personal data in texts: strict patterns, and a semi-Markov conditional random field for what they miss.

The patterns take the longest match from the left and drop it if it fails its
check, so a phone number followed by a card number is lost as a whole.  The
field looks at candidate segments of such places as wholes: how many digits,
whether they pass the checksum, which signs they hold, what touches their ends.
Dynamic programming over segments of bounded length then finds the boundaries
and kinds that are best together.  It is trained on what the patterns surely
find, alone and put side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)+")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile("[0-9@]")
CHUNK = re.compile(r"\S+")
ATOM = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
#: Longest segment that can be an entity, in atoms.
MAX_ATOMS = 16
#: Features of a segment.
FEATURES = 17
#: Documents from which training places are taken, and the most places used.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_PLACES = 400
EPOCHS = 6
#: An entity must beat reading its atoms as plain text by this log odds.
MARGIN = 2.0

Span = tuple[int, int, int]  # index of the kind, start, end


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))


def is_phone(text: str) -> bool:
    return 9 <= sum(map(str.isdecimal, text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Matches of the strict patterns, leftmost and not overlapping per kind, by kind and start.

    Every search takes time in proportion to the text, also for runs of millions of digits.
    """
    if not TRIGGER.search(text):
        return []
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        local = len(text[end:at]) - len(text[end:at].rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append((0, at - local, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    for chain in DOTTED.finditer(text):
        parts = list(re.finditer("[0-9]+", chain[0]))
        for first in range(0, len(parts) - 3, 4):
            start, end = chain.start() + parts[first].start(), chain.start() + parts[first + 3].end()
            if is_address(text[start:end]):
                found.append((1, start, end))
    found += [(2, *m.span()) for m in DIGIT_CHAIN.finditer(text) if m.end() - m.start() >= 13 and is_card(m[0])]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if is_phone(m[0])]
    return found


def places(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words with a digit or ``@``, joined by single spaces, with 7 characters or more."""
    start = end = -2
    for chunk in CHUNK.finditer(text):
        if TRIGGER.search(text, *chunk.span()):
            if chunk.start() != end + 1 or text[end] != " ":
                if end - start >= 7:
                    yield start, end
                start = chunk.start()
            end = chunk.end()
    if end - start >= 7:
        yield start, end


def segments(place: str) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
    """Atom borders of a place, candidate segments as pairs of borders, and the features of each."""
    borders = [0, *(m.end() for m in ATOM.finditer(place))]
    found, features = [], []
    for last in range(1, len(borders)):
        if not place[borders[last] - 1].isalnum():
            continue
        for first in range(last - 1, max(-1, last - 1 - MAX_ATOMS), -1):
            start, end = borders[first], borders[last]
            if end - start < 7 or not (place[start].isalnum() or place[start] in "+("):
                continue
            text = place[start:end]
            digits = sum(map(str.isdecimal, text)) if len(text) < 99 else 99
            bare = re.sub("[0-9]", "", text) if len(text) < 99 else "x"
            if "@" not in bare and bare.strip(" +().-"):
                break  # letters outside an email address: no kind fits this or any longer segment
            before, after = place[start - 1:start], place[end:end + 1]
            found.append((first, last))
            features.append((
                1, digits < 9, 9 <= digits <= 12, 13 <= digits <= 15, 16 <= digits <= 19, digits > 19, text[0] == "+",
                "+" in text[1:], not bare.strip(" -") and is_card(text), bare == "..." and len(text) <= 15 and is_address(text),
                bool(EMAIL.fullmatch(text)), "@" in text, "(" in text, text.count(" ") > 2, bare == "",
                bool(before) and (before.isalnum() or before in "._%+-@("), bool(after) and (after.isalnum() or after in "@_")))
    return borders, found, np.array(features, dtype=np.float64).reshape(-1, FEATURES)


class SegmentField:
    """A semi-Markov conditional random field; plain atoms score 0, entities by kind and features."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = weights

    def best(self, place: str) -> list[Span]:
        """The segmentation with the highest score."""
        borders, found, features = segments(place)
        if not found:
            return []
        scores = features @ self.weights - MARGIN
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
        total, choice = [0.0] * len(borders), [-1] * len(borders)
        at = 0
        for last in range(1, len(borders)):
            total[last] = total[last - 1]
            while at < len(found) and found[at][1] == last:
                score = total[found[at][0]] + tops[at]
                if score > total[last]:
                    total[last], choice[last] = score, at
                at += 1
        spans, last = [], len(borders) - 1
        while last > 0:
            if choice[last] < 0:
                last -= 1
            else:
                first = found[choice[last]][0]
                spans.append((int(kinds[choice[last]]), borders[first], borders[last]))
                last = first
        return spans

    def fit(self, examples: list[tuple[str, list[Span]]]) -> SegmentField:
        """Raise the likelihood of the given segmentations by stochastic gradient steps."""
        prepared = []
        for place, spans in examples:
            borders, found, features = segments(place)
            gold = {(start, end): kind for kind, start, end in spans}
            kinds = [gold.get((borders[first], borders[last]), -1) for first, last in found]
            if found and sum(kind >= 0 for kind in kinds) == len(spans):
                prepared.append((len(borders), found, features, kinds))
        self.weights, squares = np.zeros((FEATURES, len(KINDS))), np.full((FEATURES, len(KINDS)), 1e-6)
        self.weights[0] = -MARGIN
        for _ in range(EPOCHS):
            for borders, found, features, kinds in prepared:
                slope = self._slope(borders, found, features, kinds) - 1e-3 * self.weights
                squares += slope**2
                self.weights += 0.5 * slope / np.sqrt(squares)
        return self

    def _slope(self, borders: int, found: list[tuple[int, int]], features: np.ndarray, kinds: list[int]) -> np.ndarray:
        """Observed minus expected features, with expectations from forward and backward sums."""
        scores = features @ self.weights
        whole = np.logaddexp.reduce(scores, axis=1)
        forward, backward = [0.0] * borders, [0.0] * borders
        at = 0
        for last in range(1, borders):
            forward[last] = forward[last - 1]
            while at < len(found) and found[at][1] == last:
                forward[last] = np.logaddexp(forward[last], forward[found[at][0]] + whole[at])
                at += 1
        by_first = sorted(range(len(found)), key=lambda i: -found[i][0])
        at = 0
        for first in range(borders - 2, -1, -1):
            backward[first] = backward[first + 1]
            while at < len(by_first) and found[by_first[at]][0] == first:
                i = by_first[at]
                backward[first] = np.logaddexp(backward[first], backward[found[i][1]] + whole[i])
                at += 1
        outside = np.array([forward[first] + backward[last] - forward[-1] for first, last in found])
        expected = np.exp(scores + outside[:, None])
        observed = np.zeros_like(expected)
        for i, kind in enumerate(kinds):
            observed[i, kind] = kind >= 0
        return features.T @ (observed - expected)


def train_field(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SegmentField:
    """Train on places of at most ``SAMPLE_DOCUMENTS`` documents, those with the smallest hash of their id.

    A place teaches if the patterns explain every long number in it that has gaps; an unbroken
    number that fails their checks is no entity.  Pairs of places with one entity each are also
    joined by a space, as the patterns can't part them.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = rows.select("id").dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)

    def taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in filter(None, batch.column("text").to_pylist()):
                if TRIGGER.search(text):
                    found.update(text[start:end] for start, end in places(text) if end - start <= 80)
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["place"])

    seen = (rows.join(F.broadcast(chosen), "id").select("text").mapInArrow(taught, "place string").distinct()
            .withColumn("kind", F.when(F.contains("place", F.lit("@")), 0).when(F.startswith("place", F.lit("+")), 1)
                        .when(F.col("place").rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\."), 2).when(F.col("place").rlike("[0-9]{13}"), 3).otherwise(4)))
    sample = [row.place for kind in range(5) for row in
              seen.where(F.col("kind") == kind).orderBy(F.xxhash64("place"), "place").limit(SAMPLE_PLACES // 4).collect()]
    return SegmentField().fit(teaching_examples(sample))


def teaching_examples(sample: list[str]) -> list[tuple[str, list[Span]]]:
    examples, single = [], []
    for place in sample:
        spans = [span for span in pattern_spans(place) if not (span[0] != 0 and "@" in place)]
        rest = place
        for _, start, end in spans:
            rest = rest[:start] + " " * (end - start) + rest[end:]
        apart = all(a[2] <= b[1] for a, b in zip(sorted(spans, key=lambda s: s[1]), sorted(spans, key=lambda s: s[1])[1:]))
        if apart and not any(sum(map(str.isdecimal, m[0])) >= 9 and not m[0].isdecimal() for m in DIGIT_CHAIN.finditer(rest)):
            examples.append((place, spans))
            if len(spans) == 1 and spans[0][1:] == (0, len(place)):
                single.append((spans[0][0], place))
    step = len(single) // 3 + 1
    for (kind, one), (other_kind, other) in zip(single, single[step:] + single[:step]):
        examples.append((f"{one} {other}", [(kind, 0, len(one)), (other_kind, len(one) + 1, len(one) + 1 + len(other))]))
    return examples


def all_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and those with the field's spans that overlap none of them; both by kind and start."""
    strict = pattern_spans(text)
    if not TRIGGER.search(text):
        return strict, strict
    taken, more = sorted((start, end) for _, start, end in strict), []
    at = 0
    for start, end in places(text):
        for kind, first, last in reversed(field.best(text[start:end])):
            first, last = first + start, last + start
            while at < len(taken) and taken[at][1] <= first:
                at += 1
            if not any(a < last and first < b for a, b in taken[at:at + 4]):
                more.append((kind, first, last))
    return strict, sorted(strict + more)


def find_private_spans(documents: DataFrame, field: SegmentField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, pattern_spans, spans``: arrays of ``kind, start, end`` in characters, the end exclusive.

    Spans are ordered by kind (email, ip, card, phone) and start.  Null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field.weights)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in spans]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SegmentField(shared.value)
        for batch in batches:
            found = [all_spans(text or "", model) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([named(a) for a, _ in found], span),
                                              pa.array([named(b) for _, b in found], span)], [id_column, "pattern_spans", "spans"])

    kind = documents.schema[id_column].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int>>"
    return documents.select(id_column, text_column).mapInArrow(rows, f"`{id_column}` {kind}, pattern_spans {spans}, spans {spans}")
