"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before kept, and the folder of the tables; all but the last
return the columns of ``documents``.  ``run`` stores every stage's result under
the session's shared folder, so a lost executor or a failed stage never repeats
the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlex.llm import byte_bpe, line_dedup, near_duplicates, source_mix, toxicity
from domainlex.llm.queries import VOCABULARY_FILE, table
from domainlex.session import stage


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    lexicon = toxicity.learn_lexicon(docs, table(spark, sf_dir, "labels"))
    scored = toxicity.score_texts(docs, lexicon, score_column="toxicity_score")
    return scored.where("toxicity_score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that documents with smaller ids have; ``n_chars`` follows the text.

    Documents of which nothing but white space is left go; those that were blank before stay.
    """
    kept = line_dedup.drop_repeated_lines(docs).where(F.col("n_dropped").eqNullSafe(0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; those it leaves out go."""
    repeats = source_mix.mix_sources(docs).groupBy("doc_id").agg(F.max("repeats").alias("repeats"))
    times = F.array_repeat(F.lit(0), F.coalesce("repeats", F.lit(1)))
    return docs.join(repeats, "doc_id", "left").withColumn("copy", F.explode(times)).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    checked = docs.select("doc_id", "source", "lang", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    decoded = byte_bpe.encode_texts(checked, ranks, decoded_column="decoded")
    return decoded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          (F.crc32("decoded") == F.col("text_crc32")).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table of documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
