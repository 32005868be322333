"""Mix sources to target weights by thresholds on a hash of each document.

Each source gets a share of the corpus by its weight.  Where that share exceeds
the source, whole copies are taken first and a part of the documents once more.
The part is found without sorting: words are summed by source and the upper
bits of a hash, the running sum finds the bucket that holds the cut, and only
that bucket is summed again by the next bits.  Where a source then still misses its
target, the document whose size comes nearest to the gap is taken once more, or once
less.  The same documents are taken in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlex.session import stage

#: Bits of the hash that one histogram resolves, and the number of histograms.
BUCKET_BITS = 12
LEVELS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``id, size, source_size, target, repeats, taken``: how often each document enters the mix.

    ``size`` counts words; a null text has none.  ``weights`` go round the sources in code point
    order, with a null source last.  A source's target is its share by weight of all words, but at
    most ``max_repeats`` times its own words; what is left over goes to the others by weight.
    Documents without words never change a sum and are taken as their hash says.  Equal ids hash
    alike, so they are taken alike.
    """
    sized = stage(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                   word_count(F.col(text_column)).alias("size"))
                  .withColumn("hash", F.shiftrightunsigned(F.xxhash64("id"), 64 - BUCKET_BITS * LEVELS)), "sizes")
    budgets = stage(_with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats),
                    "budgets")
    cuts = _thresholds(sized, budgets)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    repeats = F.col("copies") + (F.col("hash") < F.col("cut")).cast("int")
    dealt = sized.withColumn("key", key).join(cuts.withColumn("key", key).drop("source"), "key").withColumn("repeats", repeats)
    changes = stage(_nearest_to_gap(dealt, max_repeats), "changes")
    taken = F.col("repeats") + F.coalesce("change", F.lit(0))
    return (dealt.join(changes, ["key", "id"], "left")
            .select(F.col("id").alias(id_column), "size", "source_size", "target", taken.alias("repeats"),
                    (taken * F.col("size")).alias("taken")))


def _nearest_to_gap(dealt: DataFrame, max_repeats: int) -> DataFrame:
    """``key, id, change``: at most one document per source that brings it nearer to its target, once more (1) or less (-1)."""
    documents = dealt.where("id IS NOT NULL").groupBy("key", "id", "repeats").agg(F.sum("size").alias("words"))
    gaps = dealt.groupBy("key").agg((F.max("target") - F.sum(F.col("repeats") * F.col("size"))).alias("gap"))
    gap, left = F.col("gap"), F.abs(F.abs("gap") - F.col("words"))
    possible = F.when(gap > 0, F.col("repeats") < max_repeats).otherwise(F.col("repeats") > 0)
    nearest = documents.join(gaps, "key").where(possible & (left < F.abs(gap))).groupBy("key").agg(
        F.min(F.struct(left.alias("left"), "id", F.signum(gap).cast("int").alias("change"))).alias("nearest"))
    return nearest.select("key", "nearest.id", "nearest.change")


def _with_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Share all words by weight, with every source capped at ``max_repeats`` times its size.

    Sources are capped in the order of size to weight.  The first source in that order that its
    share of the rest doesn't exceed ends the capping: it and all later ones share by weight.
    The table has one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    pattern = F.array(*map(F.lit, weights))
    weighted = sources.withColumn("weight", F.get(pattern, (F.row_number().over(ordered) - 1) % len(weights)))
    limit = F.col("source_size") * max_repeats
    by_room = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    rest = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    rest_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = weighted.withColumn("level", rest / rest_weight).withColumn("room", limit / F.col("weight"))
    final = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everyone)["level"]
    target = F.least(limit.cast("double"), final * F.col("weight"))
    copies = F.floor(F.try_divide(target, F.col("source_size")))
    return (shared.withColumn("target", F.coalesce(target, limit.cast("double")))
            .withColumn("copies", F.coalesce(copies, F.lit(0)).cast("int"))
            .select("source", "source_size", "target", "copies",
                    (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget")))


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` with ``cut``: documents with a smaller hash fill the budget as nearly as whole buckets can."""
    cuts = budgets.withColumn("cut", F.lit(0).cast("bigint"))
    for level in range(LEVELS):
        shift = BUCKET_BITS * (LEVELS - 1 - level)
        bucket = F.shiftright("hash", shift)
        found = sized.alias("rows").join(F.broadcast(cuts.alias("cuts")) if level == 0 else cuts.alias("cuts"),
                                         F.col("rows.source").eqNullSafe(F.col("cuts.source")))
        if level:
            found = found.where(F.shiftright("hash", shift + BUCKET_BITS) == F.shiftright("cut", shift + BUCKET_BITS))
        sums = found.groupBy("rows.source", bucket.alias("bucket")).agg(F.sum("rows.size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ends = sums.withColumn("upto", upto)
        cuts = stage(_move_cuts(cuts, ends, shift, last=level == LEVELS - 1), "cuts")
    return cuts


def _move_cuts(cuts: DataFrame, ends: DataFrame, shift: int, last: bool) -> DataFrame:
    """Move each cut to the start of the bucket where its budget ends, or on the last level to its nearer side."""
    joined = ends.alias("ends").join(cuts.alias("cuts"), F.col("ends.source").eqNullSafe(F.col("cuts.source")))
    over = F.col("upto") - F.col("budget")
    under = F.col("budget") - (F.col("upto") - F.col("words"))
    start = F.shiftleft("bucket", shift)
    place = F.when(over < under, start + (1 << shift)).otherwise(start) if last else start
    crossing = (joined.where(over > 0).groupBy("cuts.source")
                .agg(F.min(F.struct("bucket", place.alias("cut"), (F.col("upto") - F.col("words")).alias("used"))).alias("at")))
    return (cuts.alias("cuts").join(crossing.alias("found"), F.col("cuts.source").eqNullSafe(F.col("found.source")), "left")
            .select("cuts.source", "source_size", "target", "copies",
                    (F.col("budget") - F.coalesce("at.used", F.lit(0))).alias("budget"), F.coalesce("at.cut", "cuts.cut").alias("cut")))
