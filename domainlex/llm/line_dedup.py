"""Drop lines that many documents share, such as boilerplate, menus and licence texts.

Every line is normalised and hashed, the distinct documents of each hash are
counted, and a repeated line stays only in the smallest document id that holds
it.  Only hashes and positions are shuffled; texts meet just the list of their
own dropped positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # For pure ASCII, lower() gives the same result and is much faster than translate().
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """``documents`` with the remaining lines of each text in their order, and ``n_lines, n_dropped``.

    Lines whose key has ``min_chars`` characters or more and is found in ``min_documents`` documents
    or more are dropped everywhere but in the smallest document holding them.  A null or empty text
    is one empty line.  Rows that share an id count as one document; rows without an id keep all
    lines and are not counted.  Columns already named like the counts are replaced.
    """
    others = [name for name in documents.columns if name not in (text_column, "n_lines", "n_dropped")]
    texts = documents.select(F.struct(*(f"`{name}`" for name in others)).alias("row"), F.col(id_column).alias("id"),
                             F.split(F.coalesce(text_column, F.lit("")), "\n", -1).alias("lines"))
    keyed = (texts.where("id IS NOT NULL").select("id", F.posexplode("lines").alias("position", "line"))
             .where(F.char_length("line") >= min_chars).select("id", "position", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             # Two hashes, as one of 64 bits would confuse lines of a corpus with billions of them.
             .select("id", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("second"), "key").alias("hash2")))
    if min_documents == 2:
        repeated = keyed.groupBy("hash", "hash2").agg(F.min("id").alias("keeper"), F.max("id").alias("last")).where("keeper < last")
    else:
        repeated = (keyed.select("hash", "hash2", "id").distinct().groupBy("hash", "hash2")
                    .agg(F.min("id").alias("keeper"), F.count("*").alias("documents"))
                    .where(F.col("documents") >= min_documents))
    dropped = (keyed.join(repeated.select("hash", "hash2", "keeper"), ["hash", "hash2"]).where("id > keeper")
               .groupBy("id").agg(F.collect_set("position").alias("gone")))
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return texts.join(dropped, "id", "left").select(
        "row.*", F.size("lines").cast("bigint").alias("n_lines"),
        F.size(gone).cast("bigint").alias("n_dropped"),
        F.array_join(F.transform(left, lambda position: F.get("lines", position)), "\n").alias(text_column))
