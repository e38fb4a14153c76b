"""Session helpers: a configured local session, shipping this package to Python
workers, and per-job work folders under the cluster's checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_SHIPPED_ATTR = "_crawlframe_shipped"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "crawlframe") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.speculation", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make Python UDFs of this package importable on every worker.

    Functions of the package are pickled by value, so executors need no copy of
    the source tree. Called by every operator that runs Python code in tasks.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    from pyspark import cloudpickle

    import crawlframe

    cloudpickle.register_pickle_by_value(crawlframe)
    setattr(sc, _SHIPPED_ATTR, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session without one gets a fresh
    temporary folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running crawl jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crawlframe-ckpt-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str, source: str, growing: bool = False) -> str:
    """A stable folder under the checkpoint root for output `name` derived
    from the input file or folder `source`: a job run again on the same,
    unchanged input writes there again (a new version, or nothing when its
    batches were applied already).

    The key covers every data file of the input, so an input that gained or
    changed a file anywhere gets a new folder. With `growing`, the folder
    stays: for outputs that keep track of the files they took in."""
    from crawlframe.sources.versioned import data_files

    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    key = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    if not growing:
        key += "|".join(f"{f}|{mark}" for f, mark in sorted(data_files(spark, source).items()))
    # Spark adds a per-application folder under the configured one; stable
    # outputs live beside those, in the configured folder itself.
    base = checkpoint_root(spark).rsplit("/", 1)[0]
    return f"{base}/crawlframe-outputs/{name}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def materialize(df):
    """`df` computed once and written to the checkpoint folder, with its
    lineage cut: for an intermediate that several branches of a plan read,
    so the shuffles behind it run once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
