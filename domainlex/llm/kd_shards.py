"""Balanced shards of related documents by k-d tree partitioning.

All documents start in one cell.  Each step cuts every cell that still stands
for several shards along its widest metadata dimension, at the weighted median
that divides its bytes as its shards are divided.  Medians come from a
histogram of bytes per cell, refined once within the bucket that holds the
cut, so only counts for a few cells reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlex.session import stage

#: Coordinates are integers below 2**48; each histogram resolves 16 bits.
BITS = 48
BUCKET_BITS = 16
#: Rows of a shard that are numbered together, on average.
ROWS_PER_CELL = 10_000


def document_size(text: Column) -> Column:
    """Stored bytes: the text in UTF-8 and a record header."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 16


def shard_documents(documents: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text",
                    names: tuple[str, ...] = ("source", "lang"), numbers: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``id, size, text_crc32, shard, slot``: shards of nearly equal bytes, slots numbered from 0 in each.

    ``names`` are dimensions whose values are put in code point order, null first; ``numbers`` are
    dimensions on a logarithmic scale, null and negative ones as 0.  Rows that are equal in a
    dimension are spread by a hash of id and text, so a value that most rows share can still be
    cut anywhere.  Null texts have no bytes but their header.  Rows equal in id and text stay together.
    """
    tie = F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 24)) / F.lit(float(1 << 24))
    plain = stage(documents.select(
        F.col(id_column).alias("id"), document_size(F.col(text_column)).alias("size"),
        F.crc32(F.coalesce(text_column, F.lit(""))).alias("text_crc32"), tie.alias("tie"),
        *(F.col(name).alias(f"name{i}") for i, name in enumerate(names)),
        *(F.log1p(F.greatest(F.coalesce(name, F.lit(0)).cast("double"), F.lit(0.0)) + tie).alias(f"number{i}")
          for i, name in enumerate(numbers))), "metadata")
    rows = plain
    for i in range(len(names)):
        rows = rows.join(_ranks(plain, i), F.col(f"name{i}").eqNullSafe(F.col(f"value{i}")))
    tops = plain.agg(F.count("*"), *(F.max(f"number{i}") for i in range(len(numbers)))).first()
    scale = float((1 << BITS) - 1)
    places = [((F.col(f"rank{i}") + F.col("tie")) / F.col(f"ranks{i}") * scale).cast("bigint") for i in range(len(names))]
    places += [(F.col(f"number{i}") / F.lit((tops[i + 1] or 0.0) + 1e-9) * scale).cast("bigint") for i in range(len(numbers))]
    rows = stage(rows.select("id", "size", "text_crc32", F.array(*places).alias("at")), "coordinates")

    cuts, cells = [], {0: shards}
    while max(cells.values()) > 1:
        cuts.append(_cut(rows.withColumn("cell", _cell(cuts)), cells, shards, len(places)))
        cells = {part: count for cell, total in cells.items()
                 for part, count in ((cell, max(1, total // 2)), (cell + total // 2, total - total // 2))}
    return _numbered(rows.withColumn("shard", _cell(cuts)), tops[0] // shards).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def _ranks(plain: DataFrame, i: int) -> DataFrame:
    """The place of each value of a named dimension among its values."""
    return (plain.select(F.col(f"name{i}").alias(f"value{i}")).distinct()
            .withColumn(f"rank{i}", F.row_number().over(Window.orderBy(f"value{i}")) - 1)
            .withColumn(f"ranks{i}", F.count("*").over(Window.partitionBy())))


def _numbers(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def _cell(cuts: list[Column]) -> Column:
    """The cell of a row after some rounds of cuts. A cell is named by its first shard."""
    if not cuts:
        return F.lit(0)
    return F.aggregate(F.array(*cuts), F.lit(0), lambda cell, cut: cell + F.when(
        F.get("at", F.get(cut["dimension"], cell).cast("int")) >= F.get(cut["place"], cell), F.get(cut["step"], cell).cast("int")).otherwise(0))


def _cut(rows: DataFrame, cells: dict[int, int], shards: int, dimensions: int) -> Column:
    """Cut every cell that stands for several shards; arrays hold dimension, place and step by cell."""
    rows = rows.where(F.col("cell").isin([cell for cell, count in cells.items() if count > 1]))
    spans = rows.groupBy("cell").agg(F.sum("size").alias("bytes"), F.array(
        *(F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i))) for i in range(dimensions))).alias("widths")).collect()
    widest, wanted, places, steps = [0] * shards, [0.0] * shards, [0] * shards, [0] * shards
    for span in spans:
        widest[span.cell] = span.widths.index(max(span.widths))
        steps[span.cell] = cells[span.cell] // 2
        wanted[span.cell] = span.bytes * steps[span.cell] / cells[span.cell]
    placed = rows.withColumn("place", F.get("at", F.get(_numbers(widest), "cell").cast("int")))
    for shift in range(BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        upper = shift + BUCKET_BITS
        inside = placed.where(F.shiftright("place", upper) == F.shiftright(F.get(_numbers(places), "cell"), upper))
        sums = inside.groupBy("cell", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("cell").orderBy("bucket"))
        crossing = (sums.withColumn("upto", upto).where(F.col("upto") > F.get(F.array(*map(F.lit, wanted)), "cell"))
                    .groupBy("cell").agg(F.min(F.struct("bucket", "bytes", "upto")).alias("at")).select("cell", "at.*"))
        for row in crossing.collect():
            before = row.upto - row.bytes
            nearer_end = shift == 0 and row.upto - wanted[row.cell] < wanted[row.cell] - before
            places[row.cell] = (row.bucket + nearer_end) << shift
            wanted[row.cell] -= before
    return F.struct(_numbers(widest).alias("dimension"), _numbers(places).alias("place"), _numbers(steps).alias("step"))


def _numbered(rows: DataFrame, rows_per_shard: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in parts that are numbered apart."""
    parts = rows_per_shard // ROWS_PER_CELL + 1
    rows = stage(rows.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(parts))), "shards")
    in_order = Window.partitionBy("shard").orderBy("part")
    offsets = (rows.groupBy("shard", "part").count()
               .select("shard", "part", (F.sum("count").over(in_order) - F.col("count")).alias("before")))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    return rows.withColumn("number", number).join(offsets, ["shard", "part"]).withColumn("slot", F.col("before") + F.col("number") - 1)
