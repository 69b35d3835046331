"""Tables that a job writes for itself or for a later run, in folders that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paytrail.session import shared_folder


def located(spark: SparkSession, path: str):
    """The Hadoop path for ``path``, and its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, files = located(spark, path)
    return files.exists(place)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder, deleted when the session's JVM ends."""
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    place, files = located(spark, path)
    files.deleteOnExit(place)
    return path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back, so that lost executors cost no recomputation."""
    path = new_folder(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_once(spark: SparkSession, path: str, save: Callable[[str], None]) -> bool:
    """Call ``save`` with a folder to write to, which becomes ``path`` in one step when all is written.

    A path that exists already is the finished work of an earlier attempt and stays as it is; then the
    result is False and ``save`` is not called.
    """
    place, files = located(spark, path)
    if files.exists(place):
        return False
    unfinished, _ = located(spark, f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}")
    files.deleteOnExit(unfinished)
    save(unfinished.toString())
    if not files.rename(unfinished, place):
        raise OSError(f"cannot move the finished work to {path}")
    return True


def write_once(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``frame`` to ``path`` in one step, unless an earlier attempt did; see ``save_once``."""
    return save_once(frame.sparkSession, path, lambda folder: frame.write.option("compression", "zstd").partitionBy(*partition_by).parquet(folder))
