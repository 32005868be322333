"""Data-quality reports over raw reviews and landed lines.

Duplicated lines, shared review keys, skewed products and late landings are
what the review jobs must tolerate; these reports count them.  Distinct counts
are grouped aggregations that Spark evaluates in two phases (de-duplicate,
then count), both with map-side partial aggregation, so a product or category
holding a large share of the rows does not end up in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlex import schemas
from domainlex.functions import text
from domainlex.functions.metrics import ratio
from domainlex.operators.topk import top_k_per_group
from domainlex.sources import landed

ON_SCALE = (1.0, 2.0, 3.0, 4.0, 5.0)
LINE = ["source_file", "line_no"]
MICROS_PER_DAY = 86_400_000_000


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Rows per category and rating, a null rating and off-scale values included."""
    return reviews.groupBy("category", "overall").agg(F.count(F.lit(1)).alias("reviews"))


def keyed_reviews(reviews: DataFrame) -> DataFrame:
    """Rows with both ``asin`` and ``reviewerID`` present, with their ``reviewID``."""
    return reviews.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull()) \
        .withColumn("reviewID", text.review_key())


def shared_review_keys(reviews: DataFrame) -> DataFrame:
    """``category, reviewID`` of the review identifiers on two or more distinct lines."""
    line = F.struct(*LINE)
    return (keyed_reviews(reviews).groupBy("category", "reviewID").agg(F.min(line).alias("_first"), F.max(line).alias("_last"))
            .where(F.col("_first") != F.col("_last")).select("category", "reviewID"))


def conflicting_review_keys(reviews: DataFrame) -> DataFrame:
    """Review identifiers on two or more distinct lines, with how they disagree.

    Only reviews with such an identifier are compared, and texts by their SHA-256 digest,
    so the shuffles carry neither the texts nor the reviews that share nothing.
    """
    compared = keyed_reviews(reviews).select("category", "reviewID", *LINE, "overall", "unixReviewTime",
                                             F.sha2("reviewText", 256).alias("_text"))
    return compared.join(shared_review_keys(reviews), ["category", "reviewID"], "left_semi").groupBy("category", "reviewID").agg(
        F.count_distinct(*[F.col(c) for c in LINE]).alias("lines"),
        F.count_distinct("overall").alias("ratings"),
        F.count_distinct("_text").alias("texts"),
        F.min("unixReviewTime").alias("first_time"),
        F.max("unixReviewTime").alias("last_time"))


def data_quality_report(reviews: DataFrame) -> DataFrame:
    """Per category: repeated lines, missing or neutral or off-scale ratings, blank text, missing keys."""
    overall, body = F.col("overall"), F.col("reviewText")
    main = reviews.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*[F.col(c) for c in LINE]).alias("distinct_lines"),
        F.count_if(overall.isNull()).alias("null_rating"),
        F.count_if(overall == 3.0).alias("neutral"),
        F.count_if(overall.isNotNull() & ~overall.isin(*ON_SCALE)).alias("off_scale"),
        F.count_if(body.isNull()).alias("null_text"),
        F.count_if(body.isNotNull() & (text.strip_whitespace(body) == F.lit(""))).alias("blank_text"),
        F.count_if(F.col("asin").isNull()).alias("null_asin"),
        F.count_if(F.col("reviewerID").isNull()).alias("null_reviewer"))
    shared = (shared_review_keys(reviews).groupBy("category")
              .agg(F.count(F.lit(1)).alias("shared_keys")))
    out = main.join(shared, "category", "left")
    return out.select(
        "category", "rows", "distinct_lines", (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
        "null_rating", "neutral", "off_scale", "null_text", "blank_text", "null_asin", "null_reviewer",
        F.coalesce(F.col("shared_keys"), F.lit(0)).cast("long").alias("shared_keys"))


def top_products_by_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed products per category by distinct lines, with their share."""
    lines = reviews.where(F.col("asin").isNotNull()).select("category", "asin", *LINE).distinct()
    per_product = lines.groupBy("category", "asin").agg(F.count(F.lit(1)).alias("reviews"))
    totals = per_product.groupBy("category").agg(F.sum("reviews").alias("_total"))
    top = top_k_per_group(per_product, ["category"], [F.col("reviews").desc(), F.col("asin").asc()], k,
                          bucket_on=["asin"])
    return top.join(F.broadcast(totals), "category").select(
        "category", "rank", "asin", "reviews", ratio(F.col("reviews"), F.col("_total")).alias("share"))


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def folder_day(source_file) -> F.Column:
    """The date in the ``landed/YYYY-MM-DD/`` segment of a landed file path."""
    return F.to_date(F.regexp_extract(source_file, r"(?:^|/)landed/(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")


def category_from_path(lines: DataFrame) -> DataFrame:
    """Distinct landed file paths with their file stem and category."""
    files = lines.select("source_file").distinct()
    return files.select("source_file", text.file_stem("source_file").alias("file_stem"),
                        text.category_from_path("source_file").alias("category"))


def landing_lateness_report(lines: DataFrame) -> DataFrame:
    """Per landing folder day and category: lines, distinct lines, late lines and the largest delay."""
    parsed = landed.with_parsed(lines)
    rows = parsed.select(
        folder_day(F.col("source_file")).alias("folder_day"),
        text.category_from_path("source_file").alias("category"),
        *LINE,
        F.datediff(utc_date(F.col("landed_at")), folder_day(F.col("source_file"))).alias("_delay"),
        F.col("reason").isNotNull().alias("_invalid"))
    return rows.groupBy("folder_day", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(*[F.col(c) for c in LINE]).alias("distinct_lines"),
        F.count_if(F.col("_delay") > 0).alias("late_lines"),
        F.coalesce(F.max(F.when(F.col("_delay") > 0, F.col("_delay"))), F.lit(0)).cast("int")
        .alias("max_delay_days"),
        F.count_if(F.col("_invalid")).alias("invalid_lines"))


def landed_schema_changes(lines: DataFrame) -> DataFrame:
    """Per landing folder day: fields that are ``new``, ``missing`` or ``retyped`` against the declared ones.

    ``lines`` counts the day's lines that show the change, ``day_lines`` all of its lines that are one JSON
    object, and ``found_types`` lists the JSON types met.  A declared field that is null is neither missing nor retyped.
    """
    objects = (landed.with_parsed(lines.dropDuplicates(LINE)).where("_obj IS NOT NULL")
               .select(folder_day(F.col("source_file")).alias("folder_day"), F.col("_obj")))
    held = F.try_variant_get("_obj", "$", "map<string,variant>")
    declared = F.array(*[F.lit(name) for name, _ in schemas.JSON_REVIEW_FIELDS])
    present = F.transform(F.map_entries(held), lambda entry: F.struct(entry["key"].alias("field"), F.schema_of_variant(entry["value"]).alias("kind")))
    absent = F.transform(F.array_except(declared, F.map_keys(held)), lambda name: F.struct(name.alias("field"), F.lit(None).cast("string").alias("kind")))
    fields = objects.select("folder_day", F.inline(F.concat(present, absent)))

    kind = F.col("kind")
    breaks = [(F.col("field") == name) & (kind != "VOID") & ~landed.JSON_TYPES[json_type](kind) for name, json_type in schemas.JSON_REVIEW_FIELDS]
    change = (F.when(kind.isNull(), "missing").when(~F.array_contains(declared, F.col("field")), "new")
              .when(reduce(Column.__or__, breaks), "retyped"))
    json_type = (F.when(kind.startswith("ARRAY<"), "array").when(kind.startswith("OBJECT<"), "object").when(kind == "STRING", "string")
                 .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").when(kind.isNotNull(), "number"))
    shown = fields.select("folder_day", "field", change.alias("change"), json_type.alias("json_type")).where("change IS NOT NULL")
    changes = shown.groupBy("folder_day", "field", "change").agg(F.count("*").alias("lines"), F.array_sort(F.collect_set("json_type")).alias("found_types"))
    days = objects.groupBy(F.col("folder_day").alias("_day")).agg(F.count("*").alias("day_lines"))
    return changes.join(days, F.col("folder_day").eqNullSafe(F.col("_day"))).select("folder_day", "field", "change", "lines", "day_lines", "found_types")
