"""Preparing raw reviews: keys, cleaning, labelling and tokenising.

All steps are narrow (no shuffle): a filter and a projection of native
expressions that Spark fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlex.functions import text
from domainlex.schemas import PREPARED_COLUMNS

#: The neutral star rating; such reviews carry no sentiment label.
NEUTRAL_RATING = 3.0


def with_review_key(reviews: DataFrame) -> DataFrame:
    """Add ``reviewID`` = ``asin-reviewerID`` (null parts skipped)."""
    return reviews.withColumn("reviewID", text.review_key("asin", "reviewerID"))


def review_keys(reviews: DataFrame) -> DataFrame:
    """One row per review row with its review identifier."""
    return reviews.select("category", "source_file", "line_no", "asin", "reviewerID",
                          text.review_key("asin", "reviewerID").alias("reviewID"))


def cleaned_text(reviews: DataFrame) -> DataFrame:
    """One row per review row with ``cleanedReview`` as training and scoring read it."""
    return reviews.select("category", "source_file", "line_no", "reviewText",
                          text.clean_text("reviewText").alias("cleanedReview"))


def prepare_reviews(reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop neutral and unrated rows, clean the text and label the sentiment.

    ``target`` is true above 3 stars.  Ratings off the 1-5 scale are kept,
    rows with null text are kept (they count in the class priors but give no
    tokens), and repeated rows stay repeated.  ``keep`` names further columns to carry along.
    """
    rated = reviews.where(F.col("overall").isNotNull() & (F.col("overall") != F.lit(NEUTRAL_RATING)))
    return rated.select(
        "category", "source_file", "line_no",
        text.review_key("asin", "reviewerID").alias("reviewID"),
        "asin", "reviewerID", "overall",
        text.clean_text("reviewText").alias("cleanedReview"),
        (F.col("overall") > F.lit(NEUTRAL_RATING)).alias("target"), *keep,
    ).select(*PREPARED_COLUMNS, *keep)


def tokenize(prepared: DataFrame, keep: tuple[str, ...] = ("category", "source_file", "line_no", "target"),
             with_position: bool = True) -> DataFrame:
    """One row per token of ``cleanedReview``; null text gives no rows.

    Tokens are the pieces between single spaces, so empty tokens are kept.
    """
    gen = F.posexplode(text.tokens("cleanedReview")).alias("pos", "word") if with_position else \
        F.explode(text.tokens("cleanedReview")).alias("word")
    out = prepared.select(*keep, gen)
    if with_position:
        out = out.withColumn("pos", F.col("pos").cast("int"))
    return out


def words(prepared: DataFrame, keep: tuple[str, ...], non_empty: bool = False) -> DataFrame:
    """Token rows ``(*keep, word)`` without positions; optionally without empty words."""
    out = prepared.select(*keep, F.explode(text.tokens("cleanedReview")).alias("word"))
    return out.where(F.col("word") != F.lit("")) if non_empty else out
