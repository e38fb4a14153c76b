"""Write-new-then-commit storage on any Hadoop file system.

Nothing here deletes or overwrites data. Every write goes to a fresh folder
whose name carries a unique attempt id, and becomes visible only through a
small commit marker: a job that dies mid-write leaves its partial folder
behind unread, and a retry writes a new folder beside it.

`VersionedTable` keeps numbered versions `v=000001-<attempt>`, ... under a
base folder; a version is current once its `_COMMITTED` marker exists. Next
to the data, a version records the ids of the batches merged into it, which
makes re-running a batch a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file of a table, nested folders included, with a mark that
    changes when the file is replaced: its size and modification time."""
    fs, p, _ = _fs(spark, path)
    found, files = fs.listFiles(p, True), {}
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files[status.getPath().toString()] = f"{status.getLen()}|{status.getModificationTime()}"
    return files


def touch(spark: SparkSession, path: str) -> None:
    write_marker(spark, path, "")


def new_attempt() -> str:
    """A unique id for one attempt at writing something."""
    return uuid.uuid4().hex[:16]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Creates the small file `path` holding `text`; an existing marker is
    left as it is (the first commit wins)."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        return
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of marker `path`, or None if it does not exist."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob `pattern` that hold a `_SUCCESS` file, the
    mark Spark's file commit leaves on a completed write; sorted by path."""
    fs, p, jvm = _fs(spark, f"{pattern.rstrip('/')}/_SUCCESS")
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(st.getPath().getParent().toString()) for st in found)


class VersionedTable:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _committed(self) -> dict[int, str]:
        fs, p, _ = _fs(self.spark, self.base)
        if not fs.exists(p):
            return {}
        out: dict[int, str] = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(st.getPath().suffix(f"/{_MARKER}")):
                number = int(name[2:].split("-", 1)[0])
                path = f"{self.base}/{name}"
                out[number] = min(out.get(number, path), path)
        return out

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def folder(self, version: int | None = None) -> str | None:
        """The folder of a committed version (the current one by default)."""
        committed = self._committed()
        if not committed:
            return None
        return committed[max(committed) if version is None else version]

    def read(self, version: int | None = None) -> DataFrame | None:
        folder = self.folder(version)
        return None if folder is None else self.spark.read.parquet(f"{folder}/data")

    def batches(self, version: int | None = None) -> set[str]:
        folder = self.folder(version)
        if folder is None or not exists(self.spark, f"{folder}/batches"):
            return set()
        return {r[0] for r in self.spark.read.parquet(f"{folder}/batches").collect()}

    def begin(self) -> str:
        """A new folder for the next version; it counts once `commit` marks it."""
        return f"{self.base}/v={(self.current() or 0) + 1:06d}-{new_attempt()}"

    def commit(self, folder: str) -> None:
        touch(self.spark, f"{folder}/{_MARKER}")

    def write(
        self, df: DataFrame, batches: set[str] | None = None, partition_by: list[str] | None = None, marks: tuple[str, ...] = ()
    ) -> int:
        """Writes `df` as the next version in a new folder, with empty files
        named `marks` beside it, and commits it; returns its number."""
        target = self.begin()
        version = int(target.rsplit("/v=", 1)[1].split("-", 1)[0])
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{target}/data")
        if batches:
            self.spark.createDataFrame([(b,) for b in sorted(batches)], "batch string").coalesce(1).write.parquet(
                f"{target}/batches"
            )
        for mark in marks:
            touch(self.spark, f"{target}/{mark}")
        self.commit(target)
        return version
