"""Stored lexicons: headerless ``word,score`` CSV parts in one folder per category.

Earlier runs left folders ``lexicon/reviews_<category>_5/`` holding a
``_SUCCESS`` marker, one or more ``part-*.csv`` files and ``.crc`` checksum
side files.  This module reads those files, given as ``(path, content)`` rows,
into typed lexicon rows, and writes and reads lexicons as CSV folders.

Line rule: the text before the first comma is the word, the rest the score
(decimal or scientific notation; ``-0.0`` stays negative zero).  A word
written as an empty field or as ``""`` is null, as Spark's CSV reader gives
it; ``null``, ``nan`` and ``na`` are ordinary words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domainlex import schemas
from domainlex.session import by_category

#: A stored lexicon read back together with its category folder.
LEXICON_WITH_CATEGORY = T.StructType(schemas.LEXICON_CSV.fields + [T.StructField("category", T.StringType())])

LEXICON_ROOT = "lexicon/"
FOLDER_SUFFIX = "_5"
FOLDER_PREFIX = "reviews_"


def lexicon_lines(files: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Every non-empty line of the ``.csv`` files, parsed: ``*keep, word, score``.

    Marker files (``_SUCCESS``) and checksum files (``.crc``) are skipped by name.
    A line without a comma is a word with a null score.
    """
    csv = files.where(F.col("path").endswith(".csv"))
    lines = csv.select(*keep, F.explode(F.split("content", "\n", -1)).alias("line")).where(F.col("line") != "")
    word = F.substring_index("line", ",", 1)
    rest = F.expr("substring(line, length(substring_index(line, ',', 1)) + 2)")
    return lines.select(
        *keep,
        F.when(~word.isin("", '""'), word).alias("word"),
        F.when(F.col("line").contains(","), rest.try_cast("double")).alias("score"))


def folder_of(path):
    """``lexicon/<folder>/<file>`` -> ``<folder>``."""
    return F.element_at(F.split(path, "/"), -2)


def read_stored_lexicon(files: DataFrame, category: str) -> DataFrame:
    """Typed ``word, score`` rows of one category's stored lexicon folder (all parts)."""
    folder = f"{LEXICON_ROOT}{FOLDER_PREFIX}{category}{FOLDER_SUFFIX}/"
    mine = files.where(F.col("path").startswith(folder)
                       & ~F.expr(f"substring(path, {len(folder) + 1})").contains("/"))
    return lexicon_lines(mine).select("word", "score")


def stored_lexicons(files: DataFrame) -> DataFrame:
    """``category, word, score`` from every lexicon folder whose name ends in ``_5``.

    Other folders (scratch runs) are ignored.  All CSV parts count, not only the last.
    """
    under_root = files.where(F.col("path").startswith(LEXICON_ROOT)
                             & (F.size(F.split("path", "/")) == 3))
    folder = folder_of(F.col("path"))
    name = F.regexp_replace(F.regexp_replace(folder, f"^{FOLDER_PREFIX}", ""), f"{FOLDER_SUFFIX}\\z", "")
    lexicon_files = under_root.where(folder.endswith(FOLDER_SUFFIX)).withColumn("category", name)
    return lexicon_lines(lexicon_files, keep=("category",))


def write_lexicon_csv(lexicons: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One headerless ``word,score`` CSV folder per category (``category=<name>``)."""
    (by_category(lexicons.select("word", "score", "category"))
     .write.mode(mode).partitionBy("category").csv(path, header=False))


def read_lexicon_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lexicon CSV folders read back with declared types; the empty word reads as null."""
    return spark.read.schema(LEXICON_WITH_CATEGORY).csv(path, header=False, pathGlobFilter="*.csv") \
        .select("category", "word", "score")


def write_store(lexicons: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Publish lexicon rows as one table partitioned by category."""
    by_category(lexicons.select("word", "score", "category")).write.mode(mode).partitionBy("category").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEXICON_WITH_CATEGORY).parquet(path).select("category", "word", "score")


def read_lexicon_folders(spark: SparkSession, root: str, folder_glob: str = "*_5") -> DataFrame:
    """Every ``.csv`` part of the lexicon folders under ``root`` matching ``folder_glob``.

    Files are read with the declared ``word string, score double`` schema;
    marker and checksum files are skipped by the ``*.csv`` filter.  The category
    is the folder name without a leading ``reviews_`` and the trailing ``_5``.
    """
    rows = (spark.read.schema(schemas.LEXICON_CSV).option("pathGlobFilter", "*.csv")
            .csv(f"{root.rstrip('/')}/{folder_glob}", header=False)
            .withColumn("_folder", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)))
    name = F.regexp_replace(F.regexp_replace("_folder", f"^{FOLDER_PREFIX}", ""), f"{FOLDER_SUFFIX}\\z", "")
    return rows.select(name.alias("category"), "word", "score")
