"""Readers for the stored input tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a folder.
Schemas are declared, so a scan reads only the columns a plan uses and pushes
filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlex import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw reviews: one row per landed line, copies of a line included."""
    return spark.read.schema(schemas.REVIEWS).parquet(table_path(tables_dir, "reviews"))


def read_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly landed raw JSON lines, not yet parsed."""
    return spark.read.schema(schemas.REVIEW_LINES).parquet(table_path(tables_dir, "review_lines"))


def read_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest text files, one row per file: ``path, content``."""
    return spark.read.schema(schemas.TEXT_FILES).parquet(table_path(tables_dir, "manifests"))


def path_below(spark: SparkSession, folder: str) -> Column:
    """The path of a row's file below ``folder``, for rows with the file's URI in ``_path``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getRawPath()
    below = F.substring_index("_path", f"{root.rstrip('/')}/", -1)
    # A plus sign stands for itself in a URI's path.
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, folder: str, name_glob: str = "*.txt") -> DataFrame:
    """Small text files below ``folder``, such as manifests, in the same form: ``path`` (below the folder), ``content``."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", name_glob).text(folder, wholetext=True)
    return files.select("value", F.col("_metadata.file_path").alias("_path")) \
        .select(path_below(spark, folder).alias("path"), F.col("value").alias("content"))


def read_lexicon_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of earlier lexicon runs as stored, one row per file: ``path, content``."""
    return spark.read.schema(schemas.TEXT_FILES).parquet(table_path(tables_dir, "lexicon_files"))
