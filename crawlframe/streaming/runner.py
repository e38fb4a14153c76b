"""Starting stream queries over table folders, idempotent per-batch sinks,
and reading sinks back as tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.sources.tables import SCHEMAS
from crawlframe.sources.versioned import committed_dirs, new_attempt

# Name of the folder level that holds one micro-batch's output in a sink.
BATCH_COLUMN = "batch_id"
# State store for the queries: the seen-URL and attempt-id states never
# expire, so they live in RocksDB on local disk (with changelogs in the
# checkpoint) rather than on the JVM heap.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Stream the Parquet files of table `name` under folder `path` with the
    table's fixed schema. With `glob`, only matching file names are read
    (e.g. 'url_feed.parquet' in a folder holding several tables)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id:010d}"


def per_batch_writer(sink: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes `shape(batch)` to a new attempt
    folder inside the batch's folder under `sink`. A micro-batch replayed
    after a failure carries the same rows and id: if an attempt of it was
    already committed, the replay writes nothing, so the sink stays
    exactly-once without deleting anything."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(sink, batch_id)
        if committed_dirs(batch.sparkSession, f"{folder}/attempt=*"):
            return
        shape(batch).write.parquet(f"{folder}/attempt={new_attempt()}")

    return write


def batch_output(spark: SparkSession, sink: str, batch_id: int) -> DataFrame:
    """What a per-batch sink holds of one finished micro-batch."""
    attempts = committed_dirs(spark, f"{batch_folder(sink, batch_id)}/attempt=*")
    if not attempts:
        raise FileNotFoundError(batch_folder(sink, batch_id))
    return spark.read.parquet(attempts[0])


def read_sink(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """All batches of a per-batch sink, one committed attempt each, with the
    `batch_id` column.

    A sink that has no batch yet reads as an empty table of `schema`."""
    chosen: dict[str, str] = {}
    for path in committed_dirs(spark, f"{sink.rstrip('/')}/{BATCH_COLUMN}=*/attempt=*"):
        batch = path.rstrip("/").rsplit("/", 2)[-2]
        chosen.setdefault(batch, path)
    if not chosen:
        if schema is None:
            raise FileNotFoundError(sink)
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    df = spark.read.option("basePath", sink).parquet(*sorted(chosen.values()))
    return df.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long")).drop("attempt")


def run_available(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None
) -> None:
    """Runs a query over all data its source holds now, then stops.

    The query keeps its state in RocksDB (a checkpoint started with another
    store keeps that one). The checkpoint folder makes a second call
    continue after the last committed micro-batch."""
    conf = spark.conf
    before = conf.get(STATE_STORE_KEY, None)
    conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if before is None:
            conf.unset(STATE_STORE_KEY)
        else:
            conf.set(STATE_STORE_KEY, before)
    finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if timeout_s and not finished:
        q.stop()
        raise TimeoutError(f"stream query {q.id} did not finish within {timeout_s} s")
    err = q.exception()
    if err is not None:
        raise err
