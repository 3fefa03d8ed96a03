"""Where jobs keep intermediate and stored outputs.

Jobs never write to a machine-local temporary folder.  They take explicit
paths, or derive them from the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint()`` uses).
"""

from __future__ import annotations

import contextlib
import uuid
import weakref
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, failing if none is configured."""
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            path = current.rsplit("/", 1)[0]
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster "
            "or pass explicit output paths"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/churnlens/{job}/{uuid.uuid4().hex}"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there, and not for any other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


@contextlib.contextmanager
def open_partition_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Within this block a task that writes to up to ``most`` partition folders keeps a file open for each.

    Otherwise Spark sorts all rows of the task by folder first, which takes memory
    for every row.  A task that meets more folders sorts the rest.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextlib.contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within this block keep their state on the executors' disks instead of in their heaps.

    A stream that goes on from a checkpoint keeps the kind of state it began with.
    """
    before = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    for name, value in _STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Folders written by cut_lineage in this process, by the DataFrame that reads them.
_stored: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def cut_lineage(df):
    """Materialise ``df`` once as Parquet in the shared folder and continue from the files.

    Used where a plan is read several times or where recomputation must give the
    same rows (for example after a range sort that numbers rows).  The plan runs
    once (an RDD checkpoint of an unpersisted plan would run it twice), the files
    are columnar and compressed, and they survive the loss of executors, unlike a
    local checkpoint.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/churnlens/lineage/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _stored[stored] = path
    return stored


def drop_stored(*frames) -> None:
    """Delete the files behind results of :func:`cut_lineage` that nothing will read again.

    Frames from elsewhere, and None, are left alone.
    """
    for df in frames:
        path = _stored.pop(df, None) if df is not None else None
        if path:
            spark = df.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
