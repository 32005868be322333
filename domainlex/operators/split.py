"""Stratified, reproducible train/test split.

Exact split
-----------
Computing the cut is eager: it checkpoints the per-stratum cut table and the
cut buckets' distinct lines (both normally tiny), so the histogram is computed
once and the lines' range partitions stay fixed.

Within every ``(category, target)`` stratum of ``n`` rows, rows are ordered by
``md5('<seed>:' + reviewID)`` (lower-case hex), then ``reviewID``, ``overall``,
``cleanedReview`` (nulls first), ``source_file`` and ``line_no``.  The first
``floor(n * fraction)`` rows are ``test``; the rest are ``train``.

A window ordered over a whole stratum would sort it in one task, and one
category may hold a third of all rows.  Instead the plan finds each stratum's
cut point from a histogram:

1. count rows per stratum and hash bucket (the first ``bucket_chars`` hex
   digits of the hash: 65,536 buckets by default).  This is a partial
   aggregation, so the data itself is not shuffled;
2. a running sum over the small histogram finds, per stratum, the bucket that
   holds the cut and how many of its rows still go to ``test``;
3. rows in earlier buckets are ``test``, rows in later buckets are ``train``;
   the rows of the cut bucket (about ``n / 65536`` per stratum) collapse to
   distinct lines with copy counts (map-side); those lines are range-partitioned
   on the split order and checkpointed, and running counts inside each range
   plus per-range offsets decide how many copies of each line are ``test``;
4. the cut bucket's rows are regenerated from those lines in chunks of at most
   ``COPY_CHUNK`` copies spread over tasks, so even a huge group of copies is
   never sorted or expanded in one task.

The cut table has one row per stratum (at most twice the number of
categories), so it is broadcast and the rows are never shuffled for the join.
The result does not depend on row order or partitioning.

Approximate split
-----------------
``approx_split`` puts a row in ``test`` when its hash, read as a fraction of
the hash space, falls below the test fraction: one narrow projection with no
aggregation, exact in expectation, not per stratum.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlex.schemas import PREPARED_COLUMNS, SPLIT_COLUMNS
from domainlex.session import checkpoint_dir

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = Fraction(1, 5)
DEFAULT_BUCKET_CHARS = 4

STRATUM = ["category", "target"]


def as_fraction(value) -> Fraction:
    """A test fraction as an exact rational (0.2 -> 1/5), so that floor(n * f) is exact."""
    if isinstance(value, Fraction):
        fraction = value
    elif isinstance(value, tuple):
        fraction = Fraction(*value)
    else:
        fraction = Fraction(str(value))
    if not 0 <= fraction <= 1:
        raise ValueError(f"test fraction must lie in [0, 1], got {value!r}")
    return fraction


def split_hash(seed: int | Column = DEFAULT_SEED, review_id: str = "reviewID"):
    """Lower-case hex MD5 of ``'<seed>:' + reviewID`` (UTF-8)."""
    salt = F.concat(seed.cast("string"), F.lit(":")) if isinstance(seed, Column) else F.lit(f"{seed}:")
    return F.md5(F.concat(salt, F.col(review_id)))


def split_order(hash_col: str = "_h"):
    """The total order of rows inside a stratum."""
    return [F.col(hash_col).asc(), F.col("reviewID").asc_nulls_first(), F.col("overall").asc_nulls_first(),
            F.col("cleanedReview").asc_nulls_first(), F.col("source_file").asc_nulls_first(),
            F.col("line_no").asc_nulls_first()]


def stratum_cuts(keyed: DataFrame, fraction: Fraction) -> DataFrame:
    """Per stratum: the hash bucket holding the cut and how many of its rows are test.

    ``keyed`` has the stratum columns and ``_b`` (the hash bucket).  Strata whose
    test size is zero get no row.
    """
    hist = keyed.groupBy(*STRATUM, "_b").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*STRATUM)
    before = whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist
            .withColumn("_total", F.sum("_n").over(whole))
            .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .withColumn("_k", F.floor(F.col("_total") * F.lit(fraction.numerator)
                                      / F.lit(fraction.denominator)).cast("long")))
    return (hist
            .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_n")))
            .select(F.col("category").alias("_cat"), F.col("target").alias("_tgt"),
                    F.col("_b").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_r")))


#: Copies of one line are regenerated in chunks of at most this many rows.
COPY_CHUNK = 10_000


def _cut_lines(at_cut: DataFrame, range_partitions: int | None = None) -> DataFrame:
    """Distinct lines of the cut buckets with their copy count ``_m`` and test copies ``_t``.

    Copies of a line are whole-row equal, so they collapse into one row here
    (map-side) and a group of copies never reaches a window.  The distinct
    lines are then range-partitioned on the split order, so even one review
    identifier holding a large share of a stratum is spread over many tasks;
    the range partitions are fixed with a checkpoint (in the session's shared
    checkpoint folder), each line's position is its running count inside its
    range plus the copies of the stratum's earlier ranges.
    """
    spark = at_cut.sparkSession
    checkpoint_dir(spark)
    # Checkpointed first, so that sampling the range bounds and writing the
    # ranges read this small table instead of recomputing it from the rows.
    lines = at_cut.groupBy(*PREPARED_COLUMNS, "_h", "_r").agg(F.count(F.lit(1)).alias("_m")) \
        .checkpoint(eager=True)
    parts = range_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc() for c in STRATUM] + split_order()
    ranged = lines.repartitionByRange(parts, *ordered).checkpoint(eager=True) \
        .withColumn("_pid", F.spark_partition_id())
    per_range = ranged.groupBy(*STRATUM, "_pid").agg(F.sum("_m").alias("_pm"))
    earlier = Window.partitionBy(*STRATUM).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per stratum and range partition: bounded by strata times partitions.
    offsets = F.broadcast(per_range.withColumn("_offset", F.coalesce(F.sum("_pm").over(earlier), F.lit(0)))
                          .drop("_pm"))
    inside = Window.partitionBy(*STRATUM, "_pid").orderBy(*split_order()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    lines = ranged.withColumn("_local", F.coalesce(F.sum("_m").over(inside), F.lit(0))) \
        .join(offsets, [*STRATUM, "_pid"])
    before = F.col("_offset") + F.col("_local")
    tests = F.least(F.greatest(F.col("_r") - before, F.lit(0)), F.col("_m"))
    return lines.select(*PREPARED_COLUMNS, "_m", tests.alias("_t"))


def _regenerate(lines: DataFrame, chunk: int | None = None) -> DataFrame:
    """Expand each distinct line back into its ``_m`` copies, the first ``_t`` of them ``test``.

    Copies are interchangeable, so only their number per set matters.  A line
    first becomes one descriptor per chunk of ``chunk`` copies; descriptors are
    spread over tasks before they are expanded, so a huge group of copies is
    regenerated in parallel rather than by one task.
    """
    chunk = chunk or COPY_CHUNK
    chunks = lines.select(*PREPARED_COLUMNS, "_m", "_t",
                          F.explode(F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / chunk).cast("long")))
                          .alias("_c"))
    low = F.col("_c") * chunk
    chunks = (chunks
              .withColumn("_n", F.least(F.col("_m") - low, F.lit(chunk)))
              .withColumn("_nt", F.least(F.greatest(F.col("_t") - low, F.lit(0)), F.col("_n")))
              .repartition("source_file", "line_no", "_c"))
    rows = chunks.select(*PREPARED_COLUMNS, "_nt", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
    return rows.withColumn("split", F.when(F.col("_i") <= F.col("_nt"), F.lit("test")).otherwise(F.lit("train")))


def stratified_split(prepared: DataFrame, seed: int | Column = DEFAULT_SEED, test_fraction=DEFAULT_TEST_FRACTION,
                     bucket_chars: int = DEFAULT_BUCKET_CHARS) -> DataFrame:
    """Every prepared row once per occurrence, with ``split`` = ``train`` or ``test``.

    Rows sharing ``(source_file, line_no)`` must be copies of one line (whole-row
    equal); copies are interchangeable, so which of them land in test is not
    specified, only how many.  ``seed`` may be a column with one value in each stratum.
    """
    fraction = as_fraction(test_fraction)
    keyed = (prepared
             .withColumn("_h", split_hash(seed))
             .withColumn("_b", F.substring("_h", 1, bucket_chars)))
    # One row per (category, label) stratum: bounded by twice the number of categories.  It is
    # checkpointed (one pass over the rows) and then reused by every later step.
    checkpoint_dir(prepared.sparkSession)
    cuts = F.broadcast(stratum_cuts(keyed, fraction).checkpoint(eager=True))
    on = (keyed["category"].eqNullSafe(cuts["_cat"])) & (keyed["target"].eqNullSafe(cuts["_tgt"]))
    joined = keyed.join(cuts, on, "left")

    settled = (joined
               .where(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut")))
               .withColumn("split", F.when(F.col("_b") < F.col("_cut"), F.lit("test")).otherwise(F.lit("train"))))
    at_cut = _regenerate(_cut_lines(joined.where(F.col("_b") == F.col("_cut"))))
    return settled.select(*SPLIT_COLUMNS).unionByName(at_cut.select(*SPLIT_COLUMNS))


def approx_split(prepared: DataFrame, seed: int = DEFAULT_SEED, test_fraction=DEFAULT_TEST_FRACTION) -> DataFrame:
    """Split without sorting or aggregating: a row is test when its hash falls below the fraction.

    The split of a row depends only on the seed and its ``reviewID``; every
    stratum's test share converges to the fraction as it grows.
    """
    fraction = as_fraction(test_fraction)
    # The first 13 hex digits (52 bits) read as an integer, compared with fraction * 16^13.
    top = F.conv(F.substring(split_hash(seed), 1, 13), 16, 10).cast("long")
    threshold = (16 ** 13) * fraction.numerator // fraction.denominator
    return prepared.withColumn("split", F.when(top < F.lit(threshold), F.lit("test")).otherwise(F.lit("train"))) \
        .select(*SPLIT_COLUMNS)
