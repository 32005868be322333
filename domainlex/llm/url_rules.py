"""Allow or block web addresses by host and path rules, with a sort-merge range join.

A host is written with its labels reversed and a dot after each, so a rule's
host and all its subdomains form one interval of keys.  Intervals nest or are
apart, never cross.  In a sweep over rule borders and addresses in key order,
the last border passed names the stack of rules that are active there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` per page; ``rules`` has ``host, path, verdict``.

    A rule fits its host and all subdomains if the page's path starts with the rule's path.  The
    longest rule by host and path wins, then the one with the longer host.  Pages that no rule fits
    get a null rule and the verdict ``default``; so do null addresses and those without ``://``,
    whose host and path are empty.

    Pages are dealt out evenly by their id and each part sweeps all rule borders, so a host with
    most of the pages is no hot spot.  Both sides are sorted on disk if need be: the rules have no
    size limit.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = rule_borders(rules).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    located = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"),
                           url_path(F.col(url_column)).alias("path"))
    located = located.select("*", host_key(F.col("host")).alias("key"), F.lit(1).alias("is_page"),
                             F.pmod(F.xxhash64("id", "host", "path"), F.lit(parts)).cast("int").alias("part"))
    sweep = Window.partitionBy("part").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (borders.withColumn("is_page", F.lit(0)).unionByName(located, allowMissingColumns=True)
             .withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("is_page = 1"))
    best = F.array_max(F.transform(F.filter("active", lambda rule: F.startswith(F.col("path"), rule["path"])),
                                   lambda rule: F.struct((F.length(rule["host"]) + F.length(rule["path"])).alias("length"),
                                                         F.length(rule["host"]).alias("host_length"),
                                                         F.concat(rule["host"], rule["path"]).alias("name"),
                                                         rule["verdict"].alias("verdict"))))
    return (swept.withColumn("best", best)
            .select(F.col("id").alias(id_column), "host", "path", F.col("best.name").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def rule_borders(rules: DataFrame) -> DataFrame:
    """``key, stack``: from this key on, up to the next border, exactly the rules in ``stack`` are active.

    The interval of a host starts at its key and ends before the key whose last dot is raised to
    the next character.  A host's stack holds its own rules and those of all hosts above it.
    """
    named = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .where("host IS NOT NULL").distinct())
    labels = F.split("host", r"\.", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda first: F.array_join(F.slice(labels, first, F.size(labels) - first + 1), "."))
    hosts = named.select("host").distinct().select("host", F.explode(above).alias("upper"))
    stacks = (hosts.join(named.withColumnRenamed("host", "upper"), "upper")
              .groupBy("host").agg(F.collect_list(F.struct(F.col("upper").alias("host"), "path", "verdict")).alias("stack")))
    start = host_key(F.col("host"))
    end = F.concat(F.substring(start, F.lit(1), F.length(start) - 1), F.lit("/"))
    outer = F.filter("stack", lambda rule: rule["host"] != F.col("host"))
    return stacks.select(F.explode(F.array(F.struct(start.alias("key"), F.col("stack").alias("stack")),
                                           F.struct(end.alias("key"), outer.alias("stack")))).alias("border")).select("border.*")
