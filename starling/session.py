"""Session helpers: shared scratch locations and a default session."""

from __future__ import annotations

import atexit
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the running context or ``spark.checkpoint.dir``.  Only when
    neither is set does this set one, under the warehouse location, which a
    cluster keeps on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder on shared storage for tables one job run writes.

    Lives next to the checkpoints; a new name for every call, so runs never
    see each other's tables.  Removed when the Python process ends.
    """
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/starling-{purpose}-{uuid.uuid4().hex[:12]}"
    atexit.register(_remove, spark, path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder of this process, if Spark still runs."""
    context = spark.sparkContext
    if context._jsc is None or context._jsc.sc().isStopped():
        return
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a scratch folder and read back: later steps neither
    compute it again nor depend on the executors that did, and know its size."""
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_shuffled(df: DataFrame) -> bool:
    """Whether a join with ``df`` shuffles it, as its planned size is above what
    Spark broadcasts."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > limit


# Independent tables (and departments) are submitted as concurrent Spark
# jobs; small jobs do not fill a cluster one at a time.
PARALLEL_JOBS = 8


def in_parallel(fn, items, workers: int = PARALLEL_JOBS) -> list:
    """Run ``fn`` over ``items`` from a thread pool; results in item order.
    Spark sessions accept jobs from several threads at once."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def local_session(cores: int = 8, app: str = "starling") -> SparkSession:
    """A local session configured the way the library expects: UTC wall
    clock, adaptive execution, small shuffle fan-out, no web UI."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.driver.memory", "8g")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
            .getOrCreate())
