"""Where jobs keep the tables they write for later steps."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor and the driver must see it, so it is read from the session.
    Only a local session without the setting gets a fresh private folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="adlift-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/adlift/{name}-{uuid.uuid4().hex[:12]}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Where this process wrote the tables of its steps.
_written: WeakKeyDictionary = WeakKeyDictionary()


@contextmanager
def removing_shuffles(spark: SparkSession):
    """Have Spark remove the shuffle files of each action inside as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df, name: str):
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage before a table is read several times (for example by the
    passes of an exact quantile), so its plan runs once and a lost executor
    does not recompute it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables) -> None:
    """Remove tables returned by ``materialize`` once everything made from them is written."""
    for table in tables:
        path = _written.pop(table, None)
        if path:
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent Spark actions from several driver threads.

    Each task is a no-argument callable that triggers its own jobs; Spark
    schedules jobs from different threads side by side, so many small jobs
    share the cluster instead of queueing. Returns each task's result by name.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
