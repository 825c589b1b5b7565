"""Publishing in two steps: write aside, then switch.

A folder that others pick up should never hold half an export. So the files are written to a new folder
beside it, whose name starts with ``_`` (readers skip these), and moved into place once all are
complete. A move is one step of the file system on HDFS and local disks; object stores copy instead.
What a new version replaces is kept under ``_replaced``, for a retention job to clear.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class Store:
    """The file system that holds ``path``, whichever one Spark finds there."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def files(self, folder: str) -> list[str]:
        return [f.getPath().toString() for f in self._fs.listStatus(self._path(folder)) if f.isFile()]

    def move(self, source: str, target: str) -> None:
        """Move to ``target``, where nothing may exist yet."""
        parent = self._path(target).getParent()
        self._fs.mkdirs(parent)
        if self.exists(target) or not self._fs.rename(self._path(source), self._path(target)):
            raise FileExistsError(f"cannot move {source} to {target}")


def _beside(path: str, folder: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{folder}/{name}" if parent or path.startswith("/") else f"{folder}/{name}"


def publish(spark: SparkSession, paths: list[str], write: Callable[[str], None]) -> None:
    """Have ``write`` fill a new folder for each of ``paths``, then switch all of them.

    If a write fails, every path keeps what it held. If a switch fails, its path gets its old content back.
    """
    run = uuid.uuid4().hex
    staged = {path.rstrip("/"): _beside(path, f"_staged-{run}") for path in paths}
    for target in staged.values():
        write(target)
    for path, target in staged.items():
        store, old = Store(spark, path), _beside(path, f"_replaced/{run}")
        replaces = store.exists(path)
        if replaces:
            store.move(path, old)
        try:
            store.move(target, path)
        except Exception:
            if replaces:
                store.move(old, path)
            raise


def append_once(row: DataFrame, folder: str, name: str) -> bool:
    """Add ``row`` to the Parquet table in ``folder`` as the file ``name``; False if it is there already."""
    spark, target = row.sparkSession, f"{folder.rstrip('/')}/{name}.parquet"
    store = Store(spark, folder)
    if store.exists(target):
        return False
    aside = f"{folder.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    row.coalesce(1).write.parquet(aside)
    part = next(f for f in store.files(aside) if f.endswith(".parquet"))
    store.move(part, target)
    return True
