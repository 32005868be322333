"""Session settings and shared working folders.

Jobs that store intermediate tables or cut lineage need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; the helpers below read it from the session.  Only a
local session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings the library relies on.  ANSI mode is Spark's default; the jobs use
#: ``try_divide`` so that an empty class or cell yields null, never an error.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "domainlex",
                  extra_conf: dict | None = None) -> SparkSession:
    """A session with the settings above; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local session without one gets a private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="domainlex-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex}") if "://" not in base else (
        f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}")


def spread(frame: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition the scan of a single file that yields fewer partitions than the cluster has cores.

    A file with one Parquet row group is read by a single task, and every
    narrow step after the scan (cleaning, tokenising) stays in that task.
    Tables of several files scan in several tasks and are returned unchanged,
    so no shuffle is added to them, however many cores there are.
    """
    target = min_partitions or frame.sparkSession.sparkContext.defaultParallelism
    if len(frame._jdf.inputFiles()) == 1 and frame.rdd.getNumPartitions() < target:
        return frame.repartition(target)
    return frame


def by_category(frame: DataFrame) -> DataFrame:
    """Gather the rows of each category before a write partitioned by it.

    Otherwise every task writes a file of its own for each category.  Spark splits
    categories that are larger than its advisory partition size.
    """
    return frame.hint("rebalance", F.col("category"))


#: With this setting Spark drops a query's shuffle files when it ends, not when the driver next collects its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders staged inside each running ``stage_alone``.
_PASSING: list[list[str]] = []


def stage_alone(spark: SparkSession, build, label: str) -> DataFrame:
    """Stage the result of ``build()``, then delete the tables that were staged for it on the way.

    For results that are much smaller than what they are made from.  ``build`` must not
    use ``staged_once``, whose tables are to stay.
    """
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    _PASSING.append([])
    try:
        made = stage(build(), label)
    finally:
        passing = _PASSING.pop()
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    for path in passing[:-1]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    if _PASSING:
        _PASSING[-1].append(passing[-1])
    return made


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared checkpoint folder and read it back.

    Used where one result feeds several later steps (the split rows feed both
    training and scoring): the plan is computed once, its lineage is cut, and
    later scans get column pruning and one task per written file.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, label)
    frame.write.parquet(path)
    if _PASSING:
        _PASSING[-1].append(path)
    return spark.read.schema(frame.schema).parquet(path)


def input_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Total size, number and names of the files under ``path`` and its modification time.

    Changes when the input does.  The names are hashed where they were listed,
    so the number of calls does not grow with the number of files.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(root)
    names = jvm.org.apache.commons.lang3.ArrayUtils.hashCode(spark.read.parquet(path)._jdf.inputFiles())
    return content.getLength(), content.getFileCount(), names, fs.getFileStatus(root).getModificationTime()


_STAGED: dict[tuple, DataFrame] = {}


def staged_once(spark: SparkSession, key: tuple, build) -> DataFrame:
    """Stage the result of ``build()`` once per session and key, and reuse it afterwards.

    ``key`` must identify the inputs completely (for example with
    ``input_fingerprint``), so a changed input is staged again.
    """
    full_key = (spark.sparkContext.applicationId, checkpoint_dir(spark)) + key
    if full_key not in _STAGED:
        _STAGED[full_key] = build()
    return _STAGED[full_key]


def forget_staged() -> None:
    """Let the next query stage its inputs afresh; files staged before stay where they are."""
    _STAGED.clear()
