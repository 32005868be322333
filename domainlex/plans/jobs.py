"""Batch jobs: each stage reads its inputs, writes its output table and returns it.

Storage layout under a root folder (every table is partitioned so that later
stages read only what they need):

* ``processed/``  prepared reviews, partitioned by ``category``
* ``split/``      train and test sets, partitioned by ``category`` and ``split``
* ``lexicons/``   headerless ``word,score`` CSV, one folder per category
* ``results/``    the cross-domain results as CSV with a header

Writes fail when the output exists unless ``mode="overwrite"`` is passed.
Stages run in order and each one's write is an action, so a failing stage
stops the run before later stages start.  Re-running with ``overwrite`` gives
the same tables.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainlex import schemas
from domainlex.operators import evaluation, lexicon, merge, prepare, split
from domainlex.session import by_category, stage
from domainlex.sources import landed, lexicon_store, manifests, tables

PROCESSED, SPLIT, LEXICONS, RESULTS = "processed", "split", "lexicons", "results"
SPLIT_SCHEMA = T.StructType(schemas.PREPARED.fields + [T.StructField("split", T.StringType())])
RATING_LEXICONS = "rating_lexicons"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PREPARED).parquet(path).select(*schemas.PREPARED_COLUMNS)


def read_split(spark: SparkSession, path: str, which: str | None = None) -> DataFrame:
    """Stored split rows; ``which`` ('train' or 'test') reads only that partition."""
    rows = spark.read.schema(SPLIT_SCHEMA).parquet(path)
    if which is not None:
        rows = rows.where(F.col("split") == F.lit(which))
    return rows.select(*schemas.SPLIT_COLUMNS)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RESULTS).csv(path, header=True)


# ---------------------------------------------------------------- stages

def prepare_reviews_job(spark: SparkSession, reviews: DataFrame, manifest_rows: DataFrame, root: str,
                        manifest_path: str = manifests.NAME_MANIFEST, mode: str = "errorifexists") -> DataFrame:
    """Prepare the reviews of the manifest's categories and store them by category."""
    listed = manifests.manifest_names(manifest_rows, manifest_path)
    chosen = manifests.select_categories(reviews, listed)
    out = _path(root, PROCESSED)
    by_category(prepare.prepare_reviews(chosen)).write.mode(mode).partitionBy("category").parquet(out)
    return read_processed(spark, out)


def split_reviews_job(spark: SparkSession, root: str, seed: int = split.DEFAULT_SEED,
                      test_fraction=split.DEFAULT_TEST_FRACTION, mode: str = "errorifexists") -> DataFrame:
    """Split the stored prepared reviews and store train and test by category and split."""
    prepared = read_processed(spark, _path(root, PROCESSED))
    out = _path(root, SPLIT)
    by_category(split.stratified_split(prepared, seed, test_fraction)).write.mode(mode) \
        .partitionBy("category", "split").parquet(out)
    return read_split(spark, out)


def train_lexicons_job(spark: SparkSession, root: str, prior: float | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Train one lexicon per category from the stored training set; store each as CSV.

    Returns the stored rows, the empty word included.
    """
    train = read_split(spark, _path(root, SPLIT), "train")
    out = _path(root, LEXICONS)
    lexicon_store.write_lexicon_csv(lexicon.train_lexicon(train, prior), out, mode)
    return lexicon_store.read_lexicon_csv(spark, out).fillna("", ["word"])


def train_rating_lexicons_job(spark: SparkSession, reviews: DataFrame, manifest_rows: DataFrame, root: str,
                              manifest_path: str = manifests.URL_MANIFEST, mode: str = "errorifexists") -> DataFrame:
    """Train the rating-based lexicon for every category of the URL manifest.

    Each category's lexicon is stored as a CSV folder named ``reviews_<category>_5``.
    """
    listed = manifests.url_manifest(manifest_rows, manifest_path).where(F.col("category").isNotNull()) \
        .select("category")
    chosen = manifests.select_categories(reviews, listed).where(F.col("overall").isNotNull())
    rated = chosen.select("category", "overall", prepare.text.clean_text("reviewText").alias("cleanedReview"))
    lex = lexicon.rating_lexicon(rated).select("category", "word", "score")
    staging, out = _path(root, f"_{RATING_LEXICONS}-{uuid.uuid4().hex}"), _path(root, RATING_LEXICONS)
    lexicon_store.write_lexicon_csv(lex, staging)
    publish_category_folders(spark, staging, out, "reviews_{}_5", mode)
    return lexicon_store.read_lexicon_folders(spark, out).fillna("", ["word"])


def move(fs, source, destination) -> None:
    """Rename a folder; a rename that the file system refuses is an error."""
    if not fs.rename(source, destination):
        raise OSError(f"cannot move {source} to {destination}")


def publish_category_folders(spark: SparkSession, staging: str, target: str, pattern: str, mode: str) -> None:
    """Move ``category=<name>`` folders written by Spark to ``<target>/<pattern.format(name)>``.

    A metadata-only rename per category on the cluster file system.  With
    ``overwrite``, an existing target is first set aside as
    ``<target>-replaced-<id>``, so its folders neither mix with the new ones nor
    get lost.  A rename that the file system refuses is an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path(target)):
        if mode != "overwrite":
            raise FileExistsError(f"{target} exists; pass mode='overwrite' to replace it")
        move(fs, path(target), path(f"{target}-replaced-{uuid.uuid4().hex}"))
    fs.mkdirs(path(target))
    for name, folder in category_folders(spark, staging).items():
        move(fs, path(folder), path(path(target), pattern.format(name)))


def category_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """Category names and folders of a table that Spark partitioned by category.

    Spark escapes special characters in partition folder names as ``%XX``.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return {unquote(folder.getName()[len("category="):]): folder.toString() for folder in folders
            if folder.getName().startswith("category=")}


def evaluate_lexicons_job(spark: SparkSession, manifest_rows: DataFrame, root: str,
                          manifest_path: str = manifests.NAME_MANIFEST, mode: str = "errorifexists") -> DataFrame:
    """Score every listed category's train and test reviews with every stored lexicon; store the results CSV.

    Categories are the manifest's names that have prepared rows.
    """
    rows = read_split(spark, _path(root, SPLIT))
    listed = manifests.manifest_names(manifest_rows, manifest_path)
    # Category lists are bounded by the number of categories, never by the data.
    cats = F.broadcast(evaluation.distinct_categories(rows).join(listed, "category", "left_semi"))
    lex = lexicon_store.read_lexicon_csv(spark, _path(root, LEXICONS)).join(cats, "category", "left_semi")
    chosen = rows.join(cats, "category", "left_semi")
    result = evaluation.cross_domain_matrix(chosen, lex, cats, cats)
    out = _path(root, RESULTS)
    result.write.mode(mode).csv(out, header=True)
    return read_results(spark, out)


def sentiment_study(spark: SparkSession, reviews: DataFrame, manifest_rows: DataFrame, root: str,
                    mode: str = "errorifexists") -> DataFrame:
    """Run every stage in order, from manifest and raw reviews to the stored results."""
    prepare_reviews_job(spark, reviews, manifest_rows, root, mode=mode)
    split_reviews_job(spark, root, mode=mode)
    train_lexicons_job(spark, root, mode=mode)
    return evaluate_lexicons_job(spark, manifest_rows, root, mode=mode)


# ---------------------------------------------------------------- landing and upkeep

def ingest_landed_job(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Land JSON lines as typed reviews by category, quarantining unreadable lines.

    Idempotent: lines already in the target (same ``source_file, line_no``)
    are not written again, so re-running on the same input adds nothing.
    """
    target, bad = _path(root, "landed_reviews"), _path(root, "quarantine")
    fresh = landed.ingest(lines)
    rejects = landed.quarantine(lines)
    existing = _existing(spark, target, schemas.REVIEWS)
    if existing is not None:
        # Only the category partitions the new lines belong to can hold them: the semi-join on the
        # partition column (a category list, bounded by the number of categories) prunes the rest.
        landing = F.broadcast(merge.affected_categories(fresh))
        known = merge.in_categories(existing, landing).select("source_file", "line_no")
        fresh = fresh.join(known, ["source_file", "line_no"], "left_anti")
        seen = _existing(spark, bad, rejects.schema)
        rejects = rejects.join(seen.select("source_file", "line_no").distinct(), ["source_file", "line_no"],
                               "left_anti") if seen is not None else rejects
    by_category(fresh).write.mode("append").partitionBy("category").parquet(target)
    rejects.write.mode("append").parquet(bad)
    return spark.read.schema(schemas.REVIEWS).parquet(target).select(*schemas.REVIEW_COLUMNS)


def land_review_files_job(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Land the JSON Lines files below ``folder`` as typed reviews, each traceable to its file and line.

    Unreadable lines are quarantined; landing the same files again adds nothing.
    """
    return ingest_landed_job(spark, landed.read_line_files(spark, folder), root)


def sentiment_study_from_files(spark: SparkSession, review_folder: str, manifest_folder: str, root: str,
                               mode: str = "errorifexists") -> DataFrame:
    """The whole study from review files and a plain-text manifest to the stored results."""
    reviews = land_review_files_job(spark, review_folder, root)
    return sentiment_study(spark, reviews, tables.read_text_files(spark, manifest_folder), root, mode)


def _existing(spark: SparkSession, path: str, schema):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.schema(schema).parquet(path)


def merge_landed_job(spark: SparkSession, stored_path: str, landed_rows: DataFrame, staging: str) -> DataFrame:
    """Upsert landed reviews into the stored raw table: latest version per review identifier.

    Only the categories with landed rows are rewritten, to ``staging``, and then replace those of the
    table; other category partitions are left untouched.  ``staging`` must be on the table's file system.
    """
    stored = spark.read.schema(schemas.REVIEWS).parquet(stored_path).select(*schemas.REVIEW_COLUMNS)
    # Landed rows are used twice, and parsing them costs more than storing them.
    landed_rows = stage(landed_rows, "landed")
    # Categories with landed rows: bounded by the number of categories; prunes the stored partitions read.
    touched = F.broadcast(merge.affected_categories(landed_rows))
    merged = merge.latest_versions(merge.in_categories(stored, touched), landed_rows)
    overwrite_partitions(merged.select(*schemas.REVIEW_COLUMNS), stored_path, staging=staging)
    return spark.read.schema(schemas.REVIEWS).parquet(stored_path).select(*schemas.REVIEW_COLUMNS)


def overwrite_partitions(frame: DataFrame, path: str, by=("category",),
                         fmt: str = "parquet", staging: str | None = None) -> None:
    """Replace only the partitions present in ``frame``; other partitions stay untouched.

    With ``staging``, a folder on the same file system, partitions are written there and then take the
    place of the table's, which are kept beside ``staging``: no row is written twice or lost on the way.
    """
    writer = by_category(frame).write.mode("overwrite").partitionBy(*by).format(fmt)
    if staging is None:
        writer.option("partitionOverwriteMode", "dynamic").save(path)
    else:
        writer.option("partitionOverwriteMode", "static").save(staging)
        replace_category_folders(frame.sparkSession, staging, path)


def replace_category_folders(spark: SparkSession, staging: str, target: str) -> None:
    """Move the category folders of ``staging`` into the table ``target``.

    Folders that they replace are set aside in ``<staging>-replaced-<id>``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside = path(f"{staging.rstrip('/')}-replaced-{uuid.uuid4().hex}")
    fs.mkdirs(aside)
    for folder in map(path, category_folders(spark, staging).values()):
        current = path(path(target), folder.getName())
        if fs.exists(current):
            move(fs, current, path(aside, folder.getName()))
        move(fs, folder, current)


def refresh_categories_job(spark: SparkSession, processed_path: str, reviews: DataFrame, landed_rows: DataFrame,
                           categories: list[str]) -> DataFrame:
    """Rebuild the prepared reviews of chosen categories from all landed data.

    Only the chosen category partitions are overwritten; one without rows left
    becomes empty.
    """
    chosen = F.col("category").isin(*categories)
    rows = reviews.where(chosen).select(*schemas.REVIEW_COLUMNS) \
        .unionByName(landed_rows.where(chosen).select(*schemas.REVIEW_COLUMNS))
    rebuilt = stage(prepare.prepare_reviews(rows), "refreshed")
    overwrite_partitions(rebuilt, processed_path)
    filled = {row.category for row in rebuilt.select("category").distinct().collect()}
    for name, folder in category_folders(spark, processed_path).items():
        if name in categories and name not in filled:
            rebuilt.limit(0).drop("category").write.mode("overwrite").parquet(folder)
    return read_processed(spark, processed_path)
