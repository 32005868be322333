"""Declared schemas of every table the jobs read or write.

Nothing is inferred: JSON inference costs a pass over the data and guesses
types from whatever happens to be in the sample.
"""

from pyspark.sql import types as T

#: Typed raw reviews, one row per landed line.
REVIEWS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]

#: Raw JSON Lines as landed, not yet parsed.
REVIEW_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

#: Whole small text files (manifests, stored lexicon files) as rows.
TEXT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

#: Fields of one JSON review line and the JSON type each must have.
JSON_REVIEW_FIELDS = [
    ("reviewerID", "string"),
    ("asin", "string"),
    ("reviewerName", "string"),
    ("helpful", "integer_array"),
    ("reviewText", "string"),
    ("overall", "number"),
    ("summary", "string"),
    ("unixReviewTime", "integer"),
    ("reviewTime", "string"),
]

#: Processed (prepared) reviews.
PREPARED = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reviewID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("cleanedReview", T.StringType()),
    T.StructField("target", T.BooleanType()),
])

PREPARED_COLUMNS = [f.name for f in PREPARED.fields]
SPLIT_COLUMNS = PREPARED_COLUMNS + ["split"]

#: A lexicon as stored: headerless ``word,score`` CSV.
LEXICON_CSV = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

#: One cell of the evaluation matrix.
RESULTS = T.StructType([
    T.StructField("review_category", T.StringType()),
    T.StructField("lexicon_category", T.StringType()),
    T.StructField("review_set", T.StringType()),
    T.StructField("tp", T.LongType()),
    T.StructField("tn", T.LongType()),
    T.StructField("fp", T.LongType()),
    T.StructField("fn", T.LongType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])

RESULT_COLUMNS = [f.name for f in RESULTS.fields]
