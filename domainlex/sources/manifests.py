"""Manifests: which categories to process and where their data lives.

Two kinds of manifest exist.  The name manifest lists one category per line
(LF or CRLF line ends, blank lines allowed); the URL manifest lists download
URLs separated by any white space, the file name carrying the category
(``.../reviews_<category>_5.json.gz``).  Manifests are small files read as
``(path, content)`` rows; categories stay data, so selecting the reviews of
listed categories is a semi-join rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlex.functions import text

NAME_MANIFEST = "review-urls/reviews.txt"
URL_MANIFEST = "review-urls/reviews_urls.txt"

#: Dataset locations of a category, relative to a storage root; ``{name}`` is the category.
LOCATIONS = {
    "raw_json": "reviews/downloaded/reviews_{name}_5.json",
    "processed": "reviews/processed/{name}",
    "train": "reviews/train/{name}",
    "test": "reviews/test/{name}",
    "lexicon_raw": "lexicons/raw/{name}",
    "lexicon_csv": "lexicons/processed/{name}.csv",
}


def manifest_content(manifests: DataFrame, path: str) -> DataFrame:
    return manifests.where(F.col("path") == F.lit(path)).select("content")


def manifest_names(manifests: DataFrame, path: str = NAME_MANIFEST) -> DataFrame:
    """Distinct category names of a name manifest.

    Lines end at LF; one CR before it is dropped, so LF and CRLF files agree.
    Blank lines (empty or only white space) are skipped; other names are kept
    exactly as written.
    """
    lines = manifest_content(manifests, path).select(F.explode(F.split("content", "\n", -1)).alias("line"))
    names = lines.select(F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)"))
                         .otherwise(F.col("line")).alias("category"))
    return names.where(text.strip_whitespace("category") != F.lit("")).distinct()


def _location(template: str):
    before, after = template.split("{name}")
    return F.concat(F.lit(before), F.col("category"), F.lit(after))


def category_catalog(manifests: DataFrame, reviews: DataFrame, path: str = NAME_MANIFEST) -> DataFrame:
    """One row per listed category with its dataset locations and whether it has reviews."""
    names = manifest_names(manifests, path)
    present = F.broadcast(reviews.select("category").distinct().withColumn("has_reviews", F.lit(True)))
    return names.join(present, "category", "left").select(
        "category", *[_location(t).alias(k) for k, t in LOCATIONS.items()],
        F.coalesce(F.col("has_reviews"), F.lit(False)).alias("has_reviews"))


def url_manifest(manifests: DataFrame, path: str = URL_MANIFEST) -> DataFrame:
    """One row per distinct URL with its file name, stem and category."""
    urls = (manifest_content(manifests, path)
            .select(F.explode(F.split("content", "[ \t\r\n]+", -1)).alias("url"))
            .where(F.col("url") != F.lit(""))
            .distinct())
    return urls.select(
        "url",
        text.last_path_segment("url").alias("file_name"),
        text.file_stem("url").alias("file_stem"),
        text.category_from_path("url").alias("category"))


def select_categories(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Reviews whose category is listed (exact match); a name listed twice selects once."""
    # A list of category names: bounded by the number of categories.
    return reviews.join(F.broadcast(categories.select("category").distinct()), "category", "left_semi")
