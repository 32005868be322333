"""Structured Streaming over landed JSON review lines.

Landed lines arrive as Parquet files of ``(source_file, line_no, value,
landed_at)`` rows in a folder.  Every job here:

* reads them with ``readStream`` and a declared schema (no inference);
* drops repeated deliveries of a line, however late they come: the keys of all
  lines taken so far are stored by landing day, and a batch is compared with
  the days it holds.  Copies of a line share their ``landed_at``;
* keeps its progress and state in a checkpoint folder, so a stopped job
  resumes where it left off without losing or repeating rows.

Sinks are either Spark's file sink (exactly once through its commit log) or
``foreachBatch`` writing each micro-batch to a folder named after its batch
id with overwrite, so a replayed batch replaces its own output instead of
adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from domainlex import schemas
from domainlex.operators import lexicon, prepare, scoring
from domainlex.operators.quality import utc_date
from domainlex.session import stage
from domainlex.sources import landed

LINE_FILES = "review_lines*.parquet"
LINE_KEY = ["source_file", "line_no"]
COUNTS = ["c", "c_pos", "c_neg"]


def landed_line_stream(spark: SparkSession, folder: str, file_glob: str = LINE_FILES,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream: every Parquet file in ``folder`` that matches, or lies in a folder that does."""
    path = f"{folder.rstrip('/')}/{file_glob}"
    spark.read.schema(schemas.REVIEW_LINES).parquet(path)  # raises an error if nothing matches
    reader = spark.readStream.schema(schemas.REVIEW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def new_lines(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The batch's lines that no earlier batch held, each once; their keys are stored under ``seen_path``.

    A batch that is replayed after a failure is compared with earlier batches only, so it gives the
    same lines again and replaces its stored keys.
    """
    spark = batch.sparkSession
    dated = batch.dropDuplicates(LINE_KEY).withColumn("day", utc_date(F.col("landed_at")))
    if batch_id:
        days = F.broadcast(dated.select("day").distinct())  # bounded by the days of one batch
        seen = (spark.read.schema("source_file string, line_no bigint, batch bigint, day date").parquet(seen_path)
                .where(F.col("batch") < batch_id).join(days, "day", "left_semi"))
        dated = dated.join(seen.select(*LINE_KEY), LINE_KEY, "left_anti")
    fresh = stage(dated, "new-lines")
    fresh.select(*LINE_KEY, "day").write.mode("overwrite").partitionBy("day").parquet(f"{seen_path.rstrip('/')}/batch={batch_id}")
    return fresh.drop("day")


def valid_reviews(lines: DataFrame) -> DataFrame:
    """Typed reviews of the valid lines (see ``domainlex.sources.landed``)."""
    return landed.scan_json_reviews(lines)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _batch_writer(path: str, partition_by: tuple[str, ...] = ()):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.write.mode("overwrite")
        if partition_by:
            out = out.partitionBy(*partition_by)
        out.parquet(f"{path.rstrip('/')}/batch={batch_id}")
    return write


# ---------------------------------------------------------------- ingest

def start_review_ingest(lines: DataFrame, prepared_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Prepare valid landed reviews into ``prepared_path`` and set invalid lines aside.

    Two queries share the source: prepared rows (each line once, neutral and
    unrated dropped) are written by batch and category; invalid lines go to the
    quarantine folder with their reason.
    """
    root = checkpoint.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, f"{root}/seen")
        _batch_writer(prepared_path, ("category",))(prepare.prepare_reviews(valid_reviews(fresh)), batch_id)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(quarantine_path)(landed.quarantine(new_lines(batch, batch_id, f"{root}/seen-by-quarantine")), batch_id)

    def started(writer, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{root}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    return [started(lines.writeStream.foreachBatch(write), "prepared"),
            started(lines.writeStream.foreachBatch(set_aside), "quarantine")]


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PREPARED).parquet(path).select(*schemas.PREPARED_COLUMNS)


# ---------------------------------------------------------------- running word counts

def start_class_word_counts(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running ``(category, word, c, c_pos, c_neg)`` over landed prepared reviews.

    Each micro-batch publishes the new totals of the words in its new lines under
    ``out_path/batch=<id>``.  They start from the totals of earlier batches, so a batch
    that is replayed gives the same totals again.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, f"{checkpoint.rstrip('/')}/seen")
        counts = stage(lexicon.class_word_counts(prepare.prepare_reviews(valid_reviews(fresh))), "batch-counts")
        if batch_id:
            before = read_latest_counts(batch.sparkSession, out_path, batch_id).join(counts, ["category", "word"], "left_semi")
            counts = counts.unionByName(before).groupBy("category", "word").agg(*(F.sum(name).alias(name) for name in COUNTS))
        _batch_writer(out_path)(counts, batch_id)

    w = lines.writeStream.foreachBatch(count).option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_latest_counts(spark: SparkSession, out_path: str, before_batch: int | None = None) -> DataFrame:
    """Current counts: each word's totals from the last batch that had it, or the last one before ``before_batch``."""
    published = spark.read.schema("category string, word string, c bigint, c_pos bigint, c_neg bigint, batch bigint").parquet(out_path)
    if before_batch is not None:
        published = published.where(F.col("batch") < before_batch)
    latest = published.groupBy("category", "word").agg(F.max(F.struct("batch", *COUNTS)).alias("latest"))
    return latest.select("category", "word", *(f"latest.{name}" for name in COUNTS))


# ---------------------------------------------------------------- scoring

def start_landed_predictions(lines: DataFrame, lexicons: DataFrame, out_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Score each distinct valid landed line with its own category's lexicon.

    ``lexicons`` is a static table fixed before the stream starts; every
    micro-batch joins its lines with it.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        rows = valid_reviews(new_lines(batch, batch_id, f"{checkpoint.rstrip('/')}/seen")).select(
            "source_file", "line_no", "category", prepare.text.review_key().alias("reviewID"), "overall",
            prepare.text.clean_text("reviewText").alias("cleanedReview"))
        keys = ["source_file", "line_no", "reviewID", "overall"]
        scored = scoring.score_rows(rows, lexicons, keys)
        _batch_writer(out_path)(scored.select("source_file", "line_no", "category", "reviewID", "overall",
                                              "review_score", "pred"), batch_id)

    w = lines.writeStream.foreachBatch(score).option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_predictions(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("source_file", "line_no", "category", "reviewID", "overall",
                                               "review_score", "pred")


# ---------------------------------------------------------------- volume

def start_review_volume(lines: DataFrame, out_path: str, checkpoint: str, allowance: str = "2 days",
                        available_now: bool = True) -> StreamingQuery:
    """Landed lines per category and landing day (UTC), each day emitted once it closes.

    A day closes when the watermark, ``allowance`` behind the latest
    ``landed_at`` seen, passes its end; lines landing later than that are not
    counted.
    """
    day = F.window("landed_at", "1 day")
    counted = (lines.withWatermark("landed_at", allowance)
               .withColumn("category", prepare.text.category_from_path("source_file"))
               .groupBy("category", day.alias("day"))
               .agg(F.count(F.lit(1)).alias("lines")))
    out = counted.select("category", utc_date(F.col("day.start")).alias("landing_day"), "lines")
    w = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start(out_path)
