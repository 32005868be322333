"""The operators of this package applied to whole tables, one row of figures per document, vector or page.

Every function takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlex.llm import byte_bpe, fingerprints, kd_shards, lexical_search, line_dedup, near_duplicates, packing
from domainlex.llm import private_spans, resampling, rp_forest, source_mix, toxicity, url_rules
from domainlex.session import stage_alone

#: Address rules: host, path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), width=4)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return rp_forest.linked_vectors(table(spark, tables_dir, "embeddings"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of email addresses, network addresses, card and phone numbers in every document.

    Counts and ``base_sha256`` cover the strict patterns; ``spans`` also has what the trained model adds.
    """
    documents = table(spark, tables_dir, "documents")
    found = private_spans.find_private_spans(documents, private_spans.train_field(documents))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_spans.KINDS), F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    shards = kd_shards.shard_documents(table(spark, tables_dir, "documents"), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document, and a digest of the text without lines that other documents have."""
    kept = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its token ids and of the bytes they decode to.

    The vocabulary is in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_texts(documents, ranks, decoded_column="decoded").select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the address rules on every page."""
    rules = F.explode(F.array(*(F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
                                for host, path, verdict in URL_RULES)))
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), spark.range(1).select(rules.alias("rule")).select("rule.*"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 1, 2, 3 in turn."""
    mixed = source_mix.mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of a fifth of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    documents = table(spark, tables_dir, "documents")
    lexicon = toxicity.learn_lexicon(documents, table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_texts(documents.select("doc_id", "text"), lexicon, score_column="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, how alike they and the next document are, and groups of similar documents.

    ``component_id`` is the smallest id of a document's group; documents that share an id are in one of their groups.
    """
    documents = table(spark, tables_dir, "documents")
    # Documents that are alone need no row.
    groups = stage_alone(spark, lambda: fingerprints.similar_documents(documents).where("component_id < doc_id")
                         .groupBy("doc_id").agg(F.min("component_id").alias("component_id")), "groups")
    return fingerprints.compare_with_next(documents, groups=groups).select(
        "doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in sequences of 1,024, one row per piece with its place.

    The vocabulary is in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return packing.pack_documents(table(spark, tables_dir, "documents"), ranks, keep_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth of the documents that is drawn by it."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
